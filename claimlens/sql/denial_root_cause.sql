-- Denials and denied dollars by payer and category, ranked within payer, plus the top categories.
, ranked AS (
    SELECT p.payer_name, r.denial_category, count(*)::BIGINT AS denial_count, sum(f.billed_amount) AS total_denied_billed,
           (rank() OVER (PARTITION BY p.payer_name ORDER BY count(*) DESC))::INTEGER AS category_rank
    FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id JOIN dim_denial_reason r ON f.denial_code = r.denial_code
    WHERE f.is_denied
    GROUP BY p.payer_name, r.denial_category
)
SELECT 'payer_category' AS section, * FROM ranked
UNION ALL SELECT 'top_category', * FROM ranked WHERE category_rank = 1
