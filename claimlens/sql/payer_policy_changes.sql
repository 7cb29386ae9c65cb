-- The month of service that best splits a payer's denials of a procedure in two.
, m AS (
    SELECT p.payer_name, f.cpt_code, date_trunc('month', f.service_date) AS month, count(*) AS n, count(*) FILTER (f.is_denied) AS d
    FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id GROUP BY ALL),
s AS (
    SELECT a.payer_name, a.cpt_code, a.month, sum(b.n) AS all_n, sum(b.d) AS all_d,
           sum(b.n) FILTER (b.month < a.month) AS n, sum(b.d) FILTER (b.month < a.month) AS d
    FROM m a JOIN m b ON a.payer_name = b.payer_name AND a.cpt_code = b.cpt_code GROUP BY ALL)
SELECT payer_name, cpt_code, CAST(month AS DATE) AS change_month, n AS claims_before, all_n - n AS claims_after, d / n AS rate_before,
       (all_d - d) / (all_n - n) AS rate_after, abs(d * all_n - all_d * n) / (all_n * sqrt(all_d * (all_n - all_d) / all_n)) AS strength
FROM s WHERE n > 0 AND all_n >= 50 AND all_d > 0 AND all_d < all_n
QUALIFY row_number() OVER (PARTITION BY payer_name, cpt_code ORDER BY abs(d * all_n - all_d * n) DESC, month) = 1
