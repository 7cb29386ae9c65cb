-- Denied dollars of two departments in 2025, beside those of all departments of the same payer type.
, served AS (
    SELECT p.payer_type, v.department, CASE WHEN f.is_denied THEN f.billed_amount ELSE 0 END AS denied
    FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id JOIN dim_provider v ON f.provider_id = v.provider_id
    JOIN dim_date d ON f.service_date = d.date_key
    WHERE d.year = 2025
),
whole AS (SELECT payer_type, sum(denied) AS total FROM served GROUP BY payer_type)
SELECT s.payer_type, s.department, sum(denied) AS total_denied_billed, any_value(total) AS total_ignoring,
       coalesce(CAST(sum(denied) AS DOUBLE) / nullif(CAST(any_value(total) AS DOUBLE), 0), 0) AS share
FROM served s JOIN whole w ON s.payer_type = w.payer_type
WHERE s.department IN ('Surgery', 'Imaging')
GROUP BY s.payer_type, s.department
