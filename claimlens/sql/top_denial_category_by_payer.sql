-- Each payer's most frequent denial categories, ties kept.
SELECT payer_name, denial_category AS top_denial_category, denial_count
FROM (
    SELECT p.payer_name, r.denial_category, count(*)::BIGINT AS denial_count,
           rank() OVER (PARTITION BY p.payer_name ORDER BY count(*) DESC) AS rnk
    FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id JOIN dim_denial_reason r ON f.denial_code = r.denial_code
    WHERE f.is_denied
    GROUP BY p.payer_name, r.denial_category
)
WHERE rnk = 1
ORDER BY denial_count DESC, payer_name, top_denial_category
