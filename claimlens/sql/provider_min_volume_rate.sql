-- Provider denial rate, blank below 50 claims.
SELECT v.provider_name, count(*)::BIGINT AS total_claims, count_if(f.is_denied) / count(*) AS denial_rate,
       CASE WHEN count(*) >= 50 THEN count_if(f.is_denied) / count(*) END AS rate_min_volume
FROM fact f JOIN dim_provider v ON f.provider_id = v.provider_id
GROUP BY v.provider_name
