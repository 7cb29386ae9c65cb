-- One raw row per trimmed claim id: the first by the other twelve columns, then the raw id.
SELECT * FROM deduped
