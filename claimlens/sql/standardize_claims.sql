-- Deduplicated claims trimmed and typed, unparseable values as nulls.
SELECT * FROM typed
