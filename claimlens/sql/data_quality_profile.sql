-- Per raw claims column: rows, nulls, blanks, padded, unparseable and over-wide values.
SELECT 'claim_id' AS column_name, count(*)::BIGINT AS rows, count_if(claim_id IS NULL)::BIGINT AS null_count,
       count_if(claim_id IS NOT NULL AND trim(claim_id, ' ') = '')::BIGINT AS blank_count,
       count_if(claim_id IS NOT NULL AND trim(claim_id, ' ') <> '' AND trim(claim_id, ' ') <> claim_id)::BIGINT AS padded_count,
       (0)::BIGINT AS unparseable_count,
       (count_if(length(trim(claim_id, ' ')) > 15))::BIGINT AS over_width_count
FROM raw_claims
UNION ALL
SELECT 'patient_id' AS column_name, count(*)::BIGINT AS rows, count_if(patient_id IS NULL)::BIGINT AS null_count,
       count_if(patient_id IS NOT NULL AND trim(patient_id, ' ') = '')::BIGINT AS blank_count,
       count_if(patient_id IS NOT NULL AND trim(patient_id, ' ') <> '' AND trim(patient_id, ' ') <> patient_id)::BIGINT AS padded_count,
       (0)::BIGINT AS unparseable_count,
       (count_if(length(trim(patient_id, ' ')) > 15))::BIGINT AS over_width_count
FROM raw_claims
UNION ALL
SELECT 'provider_id' AS column_name, count(*)::BIGINT AS rows, count_if(provider_id IS NULL)::BIGINT AS null_count,
       count_if(provider_id IS NOT NULL AND trim(provider_id, ' ') = '')::BIGINT AS blank_count,
       count_if(provider_id IS NOT NULL AND trim(provider_id, ' ') <> '' AND trim(provider_id, ' ') <> provider_id)::BIGINT AS padded_count,
       (count_if(provider_id IS NOT NULL AND trim(provider_id, ' ') <> '' AND (CASE WHEN regexp_full_match(trim(provider_id, ' '), '-?[0-9]+') THEN TRY_CAST(trim(provider_id, ' ') AS INTEGER) END) IS NULL))::BIGINT AS unparseable_count,
       (0)::BIGINT AS over_width_count
FROM raw_claims
UNION ALL
SELECT 'payer_id' AS column_name, count(*)::BIGINT AS rows, count_if(payer_id IS NULL)::BIGINT AS null_count,
       count_if(payer_id IS NOT NULL AND trim(payer_id, ' ') = '')::BIGINT AS blank_count,
       count_if(payer_id IS NOT NULL AND trim(payer_id, ' ') <> '' AND trim(payer_id, ' ') <> payer_id)::BIGINT AS padded_count,
       (count_if(payer_id IS NOT NULL AND trim(payer_id, ' ') <> '' AND (CASE WHEN regexp_full_match(trim(payer_id, ' '), '-?[0-9]+') THEN TRY_CAST(trim(payer_id, ' ') AS INTEGER) END) IS NULL))::BIGINT AS unparseable_count,
       (0)::BIGINT AS over_width_count
FROM raw_claims
UNION ALL
SELECT 'cpt_code' AS column_name, count(*)::BIGINT AS rows, count_if(cpt_code IS NULL)::BIGINT AS null_count,
       count_if(cpt_code IS NOT NULL AND trim(cpt_code, ' ') = '')::BIGINT AS blank_count,
       count_if(cpt_code IS NOT NULL AND trim(cpt_code, ' ') <> '' AND trim(cpt_code, ' ') <> cpt_code)::BIGINT AS padded_count,
       (0)::BIGINT AS unparseable_count,
       (count_if(length(trim(cpt_code, ' ')) > 10))::BIGINT AS over_width_count
FROM raw_claims
UNION ALL
SELECT 'denial_code' AS column_name, count(*)::BIGINT AS rows, count_if(denial_code IS NULL)::BIGINT AS null_count,
       count_if(denial_code IS NOT NULL AND trim(denial_code, ' ') = '')::BIGINT AS blank_count,
       count_if(denial_code IS NOT NULL AND trim(denial_code, ' ') <> '' AND trim(denial_code, ' ') <> denial_code)::BIGINT AS padded_count,
       (0)::BIGINT AS unparseable_count,
       (count_if(length(trim(denial_code, ' ')) > 10))::BIGINT AS over_width_count
FROM raw_claims
UNION ALL
SELECT 'service_date' AS column_name, count(*)::BIGINT AS rows, count_if(service_date IS NULL)::BIGINT AS null_count,
       count_if(service_date IS NOT NULL AND trim(service_date, ' ') = '')::BIGINT AS blank_count,
       count_if(service_date IS NOT NULL AND trim(service_date, ' ') <> '' AND trim(service_date, ' ') <> service_date)::BIGINT AS padded_count,
       (count_if(service_date IS NOT NULL AND trim(service_date, ' ') <> '' AND (CASE WHEN regexp_full_match(trim(service_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(service_date, ' ') AS DATE) END) IS NULL))::BIGINT AS unparseable_count,
       (0)::BIGINT AS over_width_count
FROM raw_claims
UNION ALL
SELECT 'submitted_date' AS column_name, count(*)::BIGINT AS rows, count_if(submitted_date IS NULL)::BIGINT AS null_count,
       count_if(submitted_date IS NOT NULL AND trim(submitted_date, ' ') = '')::BIGINT AS blank_count,
       count_if(submitted_date IS NOT NULL AND trim(submitted_date, ' ') <> '' AND trim(submitted_date, ' ') <> submitted_date)::BIGINT AS padded_count,
       (count_if(submitted_date IS NOT NULL AND trim(submitted_date, ' ') <> '' AND (CASE WHEN regexp_full_match(trim(submitted_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(submitted_date, ' ') AS DATE) END) IS NULL))::BIGINT AS unparseable_count,
       (0)::BIGINT AS over_width_count
FROM raw_claims
UNION ALL
SELECT 'paid_date' AS column_name, count(*)::BIGINT AS rows, count_if(paid_date IS NULL)::BIGINT AS null_count,
       count_if(paid_date IS NOT NULL AND trim(paid_date, ' ') = '')::BIGINT AS blank_count,
       count_if(paid_date IS NOT NULL AND trim(paid_date, ' ') <> '' AND trim(paid_date, ' ') <> paid_date)::BIGINT AS padded_count,
       (count_if(paid_date IS NOT NULL AND trim(paid_date, ' ') <> '' AND (CASE WHEN regexp_full_match(trim(paid_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(paid_date, ' ') AS DATE) END) IS NULL))::BIGINT AS unparseable_count,
       (0)::BIGINT AS over_width_count
FROM raw_claims
UNION ALL
SELECT 'billed_amount' AS column_name, count(*)::BIGINT AS rows, count_if(billed_amount IS NULL)::BIGINT AS null_count,
       count_if(billed_amount IS NOT NULL AND trim(billed_amount, ' ') = '')::BIGINT AS blank_count,
       count_if(billed_amount IS NOT NULL AND trim(billed_amount, ' ') <> '' AND trim(billed_amount, ' ') <> billed_amount)::BIGINT AS padded_count,
       (count_if(billed_amount IS NOT NULL AND trim(billed_amount, ' ') <> '' AND (CASE WHEN regexp_full_match(trim(billed_amount, ' '), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_extract(trim(billed_amount, ' '), '^(-?)([0-9]+)(\.([0-9]+))?$', 1) || regexp_extract(trim(billed_amount, ' '), '^(-?)([0-9]+)(\.([0-9]+))?$', 2) || '.' || rpad(substr(regexp_extract(trim(billed_amount, ' '), '^(-?)([0-9]+)(\.([0-9]+))?$', 4), 1, 3), 3, '0') AS DECIMAL(38,3)), 2) AS DECIMAL(10,2)) END) IS NULL))::BIGINT AS unparseable_count,
       (0)::BIGINT AS over_width_count
FROM raw_claims
UNION ALL
SELECT 'allowed_amount' AS column_name, count(*)::BIGINT AS rows, count_if(allowed_amount IS NULL)::BIGINT AS null_count,
       count_if(allowed_amount IS NOT NULL AND trim(allowed_amount, ' ') = '')::BIGINT AS blank_count,
       count_if(allowed_amount IS NOT NULL AND trim(allowed_amount, ' ') <> '' AND trim(allowed_amount, ' ') <> allowed_amount)::BIGINT AS padded_count,
       (count_if(allowed_amount IS NOT NULL AND trim(allowed_amount, ' ') <> '' AND (CASE WHEN regexp_full_match(trim(allowed_amount, ' '), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_extract(trim(allowed_amount, ' '), '^(-?)([0-9]+)(\.([0-9]+))?$', 1) || regexp_extract(trim(allowed_amount, ' '), '^(-?)([0-9]+)(\.([0-9]+))?$', 2) || '.' || rpad(substr(regexp_extract(trim(allowed_amount, ' '), '^(-?)([0-9]+)(\.([0-9]+))?$', 4), 1, 3), 3, '0') AS DECIMAL(38,3)), 2) AS DECIMAL(10,2)) END) IS NULL))::BIGINT AS unparseable_count,
       (0)::BIGINT AS over_width_count
FROM raw_claims
UNION ALL
SELECT 'paid_amount' AS column_name, count(*)::BIGINT AS rows, count_if(paid_amount IS NULL)::BIGINT AS null_count,
       count_if(paid_amount IS NOT NULL AND trim(paid_amount, ' ') = '')::BIGINT AS blank_count,
       count_if(paid_amount IS NOT NULL AND trim(paid_amount, ' ') <> '' AND trim(paid_amount, ' ') <> paid_amount)::BIGINT AS padded_count,
       (count_if(paid_amount IS NOT NULL AND trim(paid_amount, ' ') <> '' AND (CASE WHEN regexp_full_match(trim(paid_amount, ' '), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_extract(trim(paid_amount, ' '), '^(-?)([0-9]+)(\.([0-9]+))?$', 1) || regexp_extract(trim(paid_amount, ' '), '^(-?)([0-9]+)(\.([0-9]+))?$', 2) || '.' || rpad(substr(regexp_extract(trim(paid_amount, ' '), '^(-?)([0-9]+)(\.([0-9]+))?$', 4), 1, 3), 3, '0') AS DECIMAL(38,3)), 2) AS DECIMAL(10,2)) END) IS NULL))::BIGINT AS unparseable_count,
       (0)::BIGINT AS over_width_count
FROM raw_claims
UNION ALL
SELECT 'claim_status' AS column_name, count(*)::BIGINT AS rows, count_if(claim_status IS NULL)::BIGINT AS null_count,
       count_if(claim_status IS NOT NULL AND trim(claim_status, ' ') = '')::BIGINT AS blank_count,
       count_if(claim_status IS NOT NULL AND trim(claim_status, ' ') <> '' AND trim(claim_status, ' ') <> claim_status)::BIGINT AS padded_count,
       (count_if(claim_status IS NOT NULL AND trim(claim_status, ' ') <> '' AND (CASE upper(trim(claim_status, ' ')) WHEN 'PAID' THEN 'Paid' WHEN 'DENIED' THEN 'Denied' WHEN 'PENDING' THEN 'Pending' WHEN 'VOIDED' THEN 'Voided' END) IS NULL))::BIGINT AS unparseable_count,
       (count_if(length(trim(claim_status, ' ')) > 10))::BIGINT AS over_width_count
FROM raw_claims
