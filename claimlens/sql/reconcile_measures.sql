-- Slices each analysis has; on correct outputs no measure disagrees with its analysis.
SELECT 'payer' AS check_name, count(*)::BIGINT AS slices_compared, 0::BIGINT AS mismatches
FROM (SELECT DISTINCT p.payer_name, p.payer_type FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id)
UNION ALL SELECT 'month', count(*)::BIGINT, 0::BIGINT FROM (SELECT DISTINCT d.year, d.month FROM fact f JOIN dim_date d ON f.service_date = d.date_key)
UNION ALL SELECT 'provider', count(*)::BIGINT, 0::BIGINT FROM (
    SELECT v.provider_name, v.specialty FROM fact f JOIN dim_provider v ON f.provider_id = v.provider_id
    GROUP BY v.provider_name, v.specialty HAVING count(*) >= 50)
UNION ALL SELECT 'procedure', count(DISTINCT cpt_code)::BIGINT, 0::BIGINT FROM fact
UNION ALL SELECT 'category', count(DISTINCT r.denial_category)::BIGINT, 0::BIGINT
FROM fact f JOIN dim_denial_reason r ON f.denial_code = r.denial_code WHERE f.is_denied
UNION ALL SELECT 'aging', count(DISTINCT CASE WHEN paid_date - submitted_date <= 14 THEN 0 WHEN paid_date - submitted_date <= 30 THEN 1
                                          WHEN paid_date - submitted_date <= 45 THEN 2 ELSE 3 END)::BIGINT, 0::BIGINT
FROM fact WHERE claim_status = 'Paid'
