-- Provider rates (50 claims or more), procedure rates and payment aging in one table.
SELECT 'provider' AS section, v.provider_name AS label, v.specialty AS detail, count(*)::BIGINT AS claim_count,
       count_if(f.is_denied)::BIGINT AS denied_claims,
       CAST(((20000 * count_if(f.is_denied) + count(*)) // (2 * count(*))) AS DECIMAL(20,0)) * 0.01 AS denial_rate_pct,
       NULL::DECIMAL(20,2) AS total_paid
FROM fact f JOIN dim_provider v ON f.provider_id = v.provider_id
GROUP BY v.provider_name, v.specialty HAVING count(*) >= 50
UNION ALL
SELECT 'procedure', c.cpt_code, c.description, count(*)::BIGINT, count_if(f.is_denied)::BIGINT,
       CAST(((20000 * count_if(f.is_denied) + count(*)) // (2 * count(*))) AS DECIMAL(20,0)) * 0.01, NULL
FROM fact f JOIN dim_cpt c ON f.cpt_code = c.cpt_code
GROUP BY c.cpt_code, c.description
UNION ALL
SELECT 'aging', bucket, NULL, count(*)::BIGINT, NULL, NULL, sum(paid_amount)
FROM (
    SELECT paid_amount,
           CASE WHEN paid_date - submitted_date <= 14 THEN '0-14 days'
                WHEN paid_date - submitted_date <= 30 THEN '15-30 days'
                WHEN paid_date - submitted_date <= 45 THEN '31-45 days'
                ELSE '46+ days' END AS bucket
    FROM fact WHERE claim_status = 'Paid'
) GROUP BY bucket
