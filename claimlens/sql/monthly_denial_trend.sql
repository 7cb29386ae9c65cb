-- Claims, denials and denial rate per calendar month of service.
SELECT d.year, d.month, d.month_name, count(*)::BIGINT AS total_claims, count_if(f.is_denied)::BIGINT AS denied_claims,
       CAST(((20000 * count_if(f.is_denied) + count(*)) // (2 * count(*))) AS DECIMAL(20,0)) * 0.01 AS denial_rate_pct
FROM fact f JOIN dim_date d ON f.service_date = d.date_key
GROUP BY d.year, d.month, d.month_name
ORDER BY year, month
