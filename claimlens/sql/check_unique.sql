-- Key values occurring more than once in the dimension files or among trimmed raw claim ids.
SELECT 'payers' AS table_name, 'payer_id' AS column_name, CAST(payer_id AS VARCHAR) AS key_value, count(*)::BIGINT AS occurrences
FROM payers GROUP BY payer_id HAVING count(*) > 1
UNION ALL SELECT 'providers', 'provider_id', CAST(provider_id AS VARCHAR), count(*)::BIGINT FROM providers GROUP BY provider_id HAVING count(*) > 1
UNION ALL SELECT 'cpt_codes', 'cpt_code', cpt_code, count(*)::BIGINT FROM cpt_codes GROUP BY cpt_code HAVING count(*) > 1
UNION ALL SELECT 'denial_reasons', 'denial_id', CAST(denial_id AS VARCHAR), count(*)::BIGINT FROM denial_reasons GROUP BY denial_id HAVING count(*) > 1
UNION ALL SELECT 'denial_reasons', 'denial_code', denial_code, count(*)::BIGINT FROM denial_reasons GROUP BY denial_code HAVING count(*) > 1
UNION ALL SELECT 'calendar_days', 'date_key', CAST(date_key AS VARCHAR), count(*)::BIGINT FROM calendar_days GROUP BY date_key HAVING count(*) > 1
UNION ALL SELECT 'raw_claims', 'claim_id', trim(claim_id, ' '), count(*)::BIGINT FROM raw_claims GROUP BY trim(claim_id, ' ') HAVING count(*) > 1
