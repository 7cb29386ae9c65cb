-- Each denial category's share of its payer's denied dollars.
SELECT payer_name, denial_category, total_denied_billed,
       coalesce(CAST(total_denied_billed AS DOUBLE) / nullif(CAST(payer_total AS DOUBLE), 0), 0) AS share
FROM (
    SELECT p.payer_name, r.denial_category,
           coalesce(sum(CASE WHEN f.is_denied THEN f.billed_amount END), 0) AS total_denied_billed,
           sum(coalesce(sum(CASE WHEN f.is_denied THEN f.billed_amount END), 0)) OVER (PARTITION BY p.payer_name) AS payer_total
    FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id JOIN dim_denial_reason r ON f.denial_code = r.denial_code
    GROUP BY p.payer_name, r.denial_category
)
