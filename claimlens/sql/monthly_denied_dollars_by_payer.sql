-- Denied claims and dollars per payer and service month with a year-to-date total.
SELECT payer_name, year, month, denied_claims, denied_billed,
       sum(denied_billed) OVER (PARTITION BY payer_name, year ORDER BY month ROWS UNBOUNDED PRECEDING) AS ytd_denied_billed
FROM (
    SELECT p.payer_name, d.year, d.month, count(*)::BIGINT AS denied_claims, sum(f.billed_amount) AS denied_billed
    FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id JOIN dim_date d ON f.service_date = d.date_key
    WHERE f.is_denied
    GROUP BY p.payer_name, d.year, d.month
)
