-- Denied claims and billed dollars per denial category, with average and share of all denied dollars.
SELECT denial_category, denial_count, total_billed_denied,
       CAST(((2 * CAST(total_billed_denied * 100 AS HUGEINT) + denial_count) // (2 * denial_count)) AS DECIMAL(20,0)) * 0.01
           AS avg_billed_per_denial,
       CAST(((2 * 10000 * CAST(total_billed_denied * 100 AS HUGEINT) + CAST(grand * 100 AS HUGEINT))
             // (2 * CAST(grand * 100 AS HUGEINT))) AS DECIMAL(20,0)) * 0.01 AS pct_of_total_denied_dollars
FROM (
    SELECT r.denial_category, count(*)::BIGINT AS denial_count, sum(f.billed_amount) AS total_billed_denied,
           sum(sum(f.billed_amount)) OVER () AS grand
    FROM fact f JOIN dim_denial_reason r ON f.denial_code = r.denial_code
    WHERE f.is_denied
    GROUP BY r.denial_category
)
ORDER BY total_billed_denied DESC, denial_category
