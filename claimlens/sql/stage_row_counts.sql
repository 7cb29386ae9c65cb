-- Rows per cleaning stage of a first load.
SELECT 'deduplicated' AS stage, count(*)::BIGINT AS rows FROM deduped
UNION ALL SELECT 'quarantined', count(*)::BIGINT FROM tagged WHERE rejection_reason IS NOT NULL
UNION ALL SELECT 'accepted', count(*)::BIGINT FROM tagged WHERE rejection_reason IS NULL
UNION ALL SELECT 'loaded', count(*)::BIGINT FROM fact
