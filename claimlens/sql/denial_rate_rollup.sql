-- Denial rate and denied dollars by payer type, year and quarter, with subtotals and grand total.
SELECT payer_type, year, quarter, level, total_claims, denied_claims,
       CAST(((20000 * denied_claims + total_claims) // (2 * total_claims)) AS DECIMAL(20,0)) * 0.01 AS denial_rate_pct,
       total_denied_billed
FROM (
    SELECT p.payer_type, d.year, d.quarter,
           (3 - grouping(p.payer_type) - grouping(d.year) - grouping(d.quarter))::INTEGER AS level,
           count(*)::BIGINT AS total_claims, count_if(f.is_denied)::BIGINT AS denied_claims,
           coalesce(sum(CASE WHEN f.is_denied THEN f.billed_amount END), 0) AS total_denied_billed
    FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id JOIN dim_date d ON f.service_date = d.date_key
    GROUP BY ROLLUP (p.payer_type, d.year, d.quarter)
)
