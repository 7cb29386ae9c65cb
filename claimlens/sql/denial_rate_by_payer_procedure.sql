-- Denial rate per payer and procedure with at least 30 claims.
SELECT p.payer_name, f.cpt_code, count(*)::BIGINT AS total_claims, count_if(f.is_denied)::BIGINT AS denied_claims,
       CAST(((20000 * count_if(f.is_denied) + count(*)) // (2 * count(*))) AS DECIMAL(20,0)) * 0.01 AS denial_rate_pct,
       coalesce(sum(CASE WHEN f.is_denied THEN f.billed_amount END), 0) AS total_denied_billed
FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id
GROUP BY p.payer_name, f.cpt_code
HAVING count(*) >= 30
ORDER BY denial_rate_pct DESC, payer_name, cpt_code
