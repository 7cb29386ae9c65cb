-- Text values longer than the width of their warehouse column.
SELECT DISTINCT table_name, column_name, row_id, value, length FROM (
    SELECT 'claims' AS table_name, c.name AS column_name, t.claim_id AS row_id, c.value, length(c.value)::INTEGER AS length, c.width
    FROM typed t, LATERAL (VALUES ('claim_id', t.claim_id, 15), ('patient_id', t.patient_id, 15), ('cpt_code', t.cpt_code, 10),
                                  ('denial_code', t.denial_code, 10), ('claim_status', t.claim_status, 10)) c(name, value, width)
    UNION ALL
    SELECT 'payers', c.name, CAST(p.payer_id AS VARCHAR), c.value, length(c.value)::INTEGER, c.width
    FROM payers p, LATERAL (VALUES ('payer_name', p.payer_name, 100), ('payer_type', p.payer_type, 30)) c(name, value, width)
    UNION ALL
    SELECT 'providers', c.name, CAST(p.provider_id AS VARCHAR), c.value, length(c.value)::INTEGER, c.width
    FROM providers p, LATERAL (VALUES ('provider_name', p.provider_name, 100), ('specialty', p.specialty, 50),
                                      ('department', p.department, 50)) c(name, value, width)
    UNION ALL
    SELECT 'cpt_codes', c.name, p.cpt_code, c.value, length(c.value)::INTEGER, c.width
    FROM cpt_codes p, LATERAL (VALUES ('cpt_code', p.cpt_code, 10), ('description', p.description, 150),
                                      ('category', p.category, 30)) c(name, value, width)
    UNION ALL
    SELECT 'denial_reasons', c.name, CAST(p.denial_id AS VARCHAR), c.value, length(c.value)::INTEGER, c.width
    FROM denial_reasons p, LATERAL (VALUES ('denial_code', p.denial_code, 10), ('denial_category', p.denial_category, 30),
                                           ('denial_description', p.denial_description, 150)) c(name, value, width)
    UNION ALL
    SELECT 'calendar_days', c.name, CAST(p.date_key AS VARCHAR), c.value, length(c.value)::INTEGER, c.width
    FROM calendar_days p, LATERAL (VALUES ('month_name', p.month_name, 10), ('weekday_name', p.weekday_name, 10)) c(name, value, width)
) WHERE length > width
