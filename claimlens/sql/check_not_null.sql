-- Null counts of the required typed claim columns and of every dimension file column.
SELECT 'claims' AS table_name, c.name AS column_name, c.n::BIGINT AS null_count
FROM (SELECT count_if(claim_id IS NULL) a, count_if(patient_id IS NULL) b, count_if(provider_id IS NULL) c_,
             count_if(payer_id IS NULL) d, count_if(cpt_code IS NULL) e, count_if(service_date IS NULL) f,
             count_if(submitted_date IS NULL) g, count_if(billed_amount IS NULL) h, count_if(claim_status IS NULL) i FROM typed) t,
     LATERAL (VALUES ('claim_id', a), ('patient_id', b), ('provider_id', c_), ('payer_id', d), ('cpt_code', e),
                     ('service_date', f), ('submitted_date', g), ('billed_amount', h), ('claim_status', i)) c(name, n)
UNION ALL
SELECT 'payers', c.name, c.n::BIGINT
FROM (SELECT count_if(payer_id IS NULL) a, count_if(payer_name IS NULL) b, count_if(payer_type IS NULL) c_ FROM payers) t,
     LATERAL (VALUES ('payer_id', a), ('payer_name', b), ('payer_type', c_)) c(name, n)
UNION ALL
SELECT 'providers', c.name, c.n::BIGINT
FROM (SELECT count_if(provider_id IS NULL) a, count_if(provider_name IS NULL) b, count_if(specialty IS NULL) c_,
             count_if(department IS NULL) d FROM providers) t,
     LATERAL (VALUES ('provider_id', a), ('provider_name', b), ('specialty', c_), ('department', d)) c(name, n)
UNION ALL
SELECT 'cpt_codes', c.name, c.n::BIGINT
FROM (SELECT count_if(cpt_code IS NULL) a, count_if(description IS NULL) b, count_if(category IS NULL) c_ FROM cpt_codes) t,
     LATERAL (VALUES ('cpt_code', a), ('description', b), ('category', c_)) c(name, n)
UNION ALL
SELECT 'denial_reasons', c.name, c.n::BIGINT
FROM (SELECT count_if(denial_id IS NULL) a, count_if(denial_code IS NULL) b, count_if(denial_category IS NULL) c_,
             count_if(denial_description IS NULL) d FROM denial_reasons) t,
     LATERAL (VALUES ('denial_id', a), ('denial_code', b), ('denial_category', c_), ('denial_description', d)) c(name, n)
UNION ALL
SELECT 'calendar_days', c.name, c.n::BIGINT
FROM (SELECT count_if(date_key IS NULL) a, count_if(day IS NULL) b, count_if(month IS NULL) c_, count_if(month_name IS NULL) d,
             count_if(quarter IS NULL) e, count_if(year IS NULL) f, count_if(weekday_name IS NULL) g,
             count_if(is_weekend IS NULL) h FROM calendar_days) t,
     LATERAL (VALUES ('date_key', a), ('day', b), ('month', c_), ('month_name', d), ('quarter', e), ('year', f),
                     ('weekday_name', g), ('is_weekend', h)) c(name, n)
