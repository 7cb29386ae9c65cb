-- Denial rate per provider name and specialty with at least 50 claims.
SELECT v.provider_name, v.specialty, count(*)::BIGINT AS total_claims, count_if(f.is_denied)::BIGINT AS denied_claims,
       CAST(((20000 * count_if(f.is_denied) + count(*)) // (2 * count(*))) AS DECIMAL(20,0)) * 0.01 AS denial_rate_pct
FROM fact f JOIN dim_provider v ON f.provider_id = v.provider_id
GROUP BY v.provider_name, v.specialty
HAVING count(*) >= 50
ORDER BY denial_rate_pct DESC, provider_name, specialty
