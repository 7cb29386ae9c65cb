-- Denial rate by weekday of each month, beside the same dates one month earlier.
, moved AS (SELECT DISTINCT year, month, weekday_name, CAST(date_key - INTERVAL 1 MONTH AS DATE) AS prior_date FROM dim_date),
prior AS (
    SELECT m.year, m.month, m.weekday_name, count(*) AS claims, count(*) FILTER (f.is_denied) / count(*) AS rate
    FROM moved m JOIN fact f ON f.service_date = m.prior_date
    GROUP BY ALL
),
own AS (
    SELECT d.year, d.month, d.weekday_name, count(*) AS claims, count(*) FILTER (f.is_denied) / count(*) AS rate
    FROM dim_date d JOIN fact f ON f.service_date = d.date_key
    GROUP BY ALL
)
SELECT o.year, o.month, o.weekday_name, o.claims AS total_claims, o.rate AS denial_rate, coalesce(p.claims, 0) AS prior_claims,
       coalesce(p.rate, 0) AS prior_denial_rate, o.rate - coalesce(p.rate, 0) AS rate_change
FROM own o LEFT JOIN prior p ON o.year = p.year AND o.month = p.month AND o.weekday_name = p.weekday_name
