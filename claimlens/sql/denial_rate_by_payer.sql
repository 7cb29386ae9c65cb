-- Claims, denials and denial rate per payer name and type.
SELECT p.payer_name, p.payer_type, count(*)::BIGINT AS total_claims,
       count_if(f.is_denied)::BIGINT AS denied_claims,
       CAST(((20000 * count_if(f.is_denied) + count(*)) // (2 * count(*))) AS DECIMAL(20,0)) * 0.01 AS denial_rate_pct
FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id
GROUP BY p.payer_name, p.payer_type
ORDER BY denial_rate_pct DESC, payer_name, payer_type
