-- Denial rate per procedure code.
SELECT c.cpt_code, c.description, c.category, count(*)::BIGINT AS total_claims,
       count_if(f.is_denied)::BIGINT AS denied_claims,
       CAST(((20000 * count_if(f.is_denied) + count(*)) // (2 * count(*))) AS DECIMAL(20,0)) * 0.01 AS denial_rate_pct
FROM fact f JOIN dim_cpt c ON f.cpt_code = c.cpt_code
GROUP BY c.cpt_code, c.description, c.category
ORDER BY denial_rate_pct DESC, cpt_code
