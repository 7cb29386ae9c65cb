-- Keyed fact rows of service year 2025 and payer types Medicaid or Medicare Advantage.
SELECT k.* FROM (SELECT row_number() OVER (ORDER BY claim_id)::BIGINT AS claim_key, * FROM fact) k
JOIN dim_payer p ON k.payer_id = p.payer_id JOIN dim_date d ON k.service_date = d.date_key
WHERE d.year IN (2025) AND p.payer_type IN ('Medicaid', 'Medicare Advantage')
