-- Denied claims per payer and denial code, with each code's share of the payer's denials.
SELECT payer_name, denial_code, denial_category, denial_count,
       CAST(((20000 * denial_count + payer_total) // (2 * payer_total)) AS DECIMAL(20,0)) * 0.01 AS pct_of_payers_denials
FROM (
    SELECT p.payer_name, r.denial_code, r.denial_category, count(*)::BIGINT AS denial_count,
           sum(count(*)) OVER (PARTITION BY p.payer_name) AS payer_total
    FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id JOIN dim_denial_reason r ON f.denial_code = r.denial_code
    WHERE f.is_denied
    GROUP BY p.payer_name, r.denial_code, r.denial_category
)
ORDER BY payer_name, denial_count DESC, denial_code
