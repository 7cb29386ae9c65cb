-- Rows read from each source table.
SELECT 'raw_claims' AS tbl, count(*)::BIGINT AS rows_loaded FROM raw_claims
UNION ALL SELECT 'payers', count(*)::BIGINT FROM payers
UNION ALL SELECT 'providers', count(*)::BIGINT FROM providers
UNION ALL SELECT 'cpt_codes', count(*)::BIGINT FROM cpt_codes
UNION ALL SELECT 'denial_reasons', count(*)::BIGINT FROM denial_reasons
UNION ALL SELECT 'calendar_days', count(*)::BIGINT FROM calendar_days
