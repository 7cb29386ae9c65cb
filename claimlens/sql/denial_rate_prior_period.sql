-- Each payer's monthly denial rate against the previous calendar month.
, m AS (
    SELECT p.payer_name, d.year, d.month, count_if(f.is_denied) / count(*) AS rate
    FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id JOIN dim_date d ON f.service_date = d.date_key
    GROUP BY p.payer_name, d.year, d.month
)
SELECT c.payer_name, c.year, c.month, c.rate AS denial_rate, coalesce(pr.rate, 0) AS prior_denial_rate,
       pr.rate IS NOT NULL AS has_prior, c.rate - coalesce(pr.rate, 0) AS mom_change
FROM m c LEFT JOIN m pr
  ON pr.payer_name = c.payer_name AND pr.year * 12 + pr.month = c.year * 12 + c.month - 1
