-- Loaded warehouse derived from the six source tables: deduplicated raw claims
-- (survivor = first row by the other twelve columns, then the raw id, nulls
-- last), typed claims, the first failing rule, the fact rows and the
-- dimensions with the not-denied reason.  Each query appends its SELECT.
WITH deduped AS (
    SELECT trim(claim_id, ' ') AS claim_id, patient_id, provider_id, payer_id, cpt_code, denial_code,
           service_date, submitted_date, paid_date, billed_amount, allowed_amount, paid_amount, claim_status
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY trim(claim_id, ' ')
            ORDER BY patient_id ASC NULLS LAST, provider_id ASC NULLS LAST, payer_id ASC NULLS LAST,
                     cpt_code ASC NULLS LAST, denial_code ASC NULLS LAST, service_date ASC NULLS LAST,
                     submitted_date ASC NULLS LAST, paid_date ASC NULLS LAST, billed_amount ASC NULLS LAST,
                     allowed_amount ASC NULLS LAST, paid_amount ASC NULLS LAST, claim_status ASC NULLS LAST,
                     claim_id ASC NULLS LAST) AS rn
        FROM raw_claims
    ) WHERE rn = 1
),
trimmed AS (
    SELECT trim(claim_id, ' ') AS t_claim_id, trim(patient_id, ' ') AS t_patient_id,
           trim(provider_id, ' ') AS t_provider_id, trim(payer_id, ' ') AS t_payer_id,
           trim(cpt_code, ' ') AS t_cpt_code, trim(denial_code, ' ') AS t_denial_code,
           trim(service_date, ' ') AS t_service_date, trim(submitted_date, ' ') AS t_submitted_date,
           trim(paid_date, ' ') AS t_paid_date, trim(billed_amount, ' ') AS t_billed,
           trim(allowed_amount, ' ') AS t_allowed, trim(paid_amount, ' ') AS t_paid,
           upper(trim(claim_status, ' ')) AS t_status
    FROM deduped
),
typed AS (
    SELECT
        nullif(t_claim_id, '') AS claim_id,
        nullif(t_patient_id, '') AS patient_id,
        CASE WHEN regexp_full_match(t_provider_id, '-?[0-9]+') THEN TRY_CAST(t_provider_id AS INTEGER) END AS provider_id,
        CASE WHEN regexp_full_match(t_payer_id, '-?[0-9]+') THEN TRY_CAST(t_payer_id AS INTEGER) END AS payer_id,
        nullif(t_cpt_code, '') AS cpt_code,
        nullif(t_denial_code, '') AS denial_code,
        CASE WHEN regexp_full_match(t_service_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t_service_date AS DATE) END AS service_date,
        CASE WHEN regexp_full_match(t_submitted_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t_submitted_date AS DATE) END AS submitted_date,
        CASE WHEN regexp_full_match(t_paid_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t_paid_date AS DATE) END AS paid_date,
        CASE WHEN regexp_full_match(t_billed, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(
            regexp_extract(t_billed, '^(-?)([0-9]+)(\.([0-9]+))?$', 1)
            || regexp_extract(t_billed, '^(-?)([0-9]+)(\.([0-9]+))?$', 2) || '.'
            || rpad(substr(regexp_extract(t_billed, '^(-?)([0-9]+)(\.([0-9]+))?$', 4), 1, 3), 3, '0')
            AS DECIMAL(38,3)), 2) AS DECIMAL(10,2)) END AS billed_amount,
        CASE WHEN regexp_full_match(t_allowed, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(
            regexp_extract(t_allowed, '^(-?)([0-9]+)(\.([0-9]+))?$', 1)
            || regexp_extract(t_allowed, '^(-?)([0-9]+)(\.([0-9]+))?$', 2) || '.'
            || rpad(substr(regexp_extract(t_allowed, '^(-?)([0-9]+)(\.([0-9]+))?$', 4), 1, 3), 3, '0')
            AS DECIMAL(38,3)), 2) AS DECIMAL(10,2)) END AS allowed_amount,
        CASE WHEN regexp_full_match(t_paid, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(
            regexp_extract(t_paid, '^(-?)([0-9]+)(\.([0-9]+))?$', 1)
            || regexp_extract(t_paid, '^(-?)([0-9]+)(\.([0-9]+))?$', 2) || '.'
            || rpad(substr(regexp_extract(t_paid, '^(-?)([0-9]+)(\.([0-9]+))?$', 4), 1, 3), 3, '0')
            AS DECIMAL(38,3)), 2) AS DECIMAL(10,2)) END AS paid_amount,
        CASE t_status WHEN 'PAID' THEN 'Paid' WHEN 'DENIED' THEN 'Denied'
                      WHEN 'PENDING' THEN 'Pending' WHEN 'VOIDED' THEN 'Voided' END AS claim_status
    FROM trimmed
),
tagged AS (
    SELECT t.*,
        CASE
            WHEN service_date IS NULL THEN 'Missing or unparseable service_date'
            WHEN billed_amount IS NULL THEN 'Non-numeric billed_amount'
            WHEN billed_amount <= 0 THEN 'Non-positive billed_amount'
            WHEN submitted_date < service_date THEN 'submitted_date before service_date'
            WHEN claim_status IS NULL THEN 'Unrecognized claim_status'
            WHEN submitted_date IS NULL THEN 'Missing or unparseable submitted_date'
            WHEN claim_id IS NULL OR patient_id IS NULL OR provider_id IS NULL OR payer_id IS NULL OR cpt_code IS NULL
              OR provider_id NOT IN (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL)
              OR payer_id NOT IN (SELECT payer_id FROM payers WHERE payer_id IS NOT NULL)
              OR cpt_code NOT IN (SELECT cpt_code FROM cpt_codes WHERE cpt_code IS NOT NULL)
              OR (denial_code IS NOT NULL AND denial_code NOT IN (SELECT denial_code FROM denial_reasons WHERE denial_code IS NOT NULL))
              OR service_date NOT IN (SELECT date_key FROM calendar_days WHERE date_key IS NOT NULL)
              OR length(claim_id) > 15 OR length(patient_id) > 15 OR length(cpt_code) > 10 OR length(denial_code) > 10
            THEN 'Failed reference or width check'
        END AS rejection_reason
    FROM typed t
),
fact AS (
    SELECT claim_id, patient_id, provider_id, payer_id, cpt_code, coalesce(denial_code, 'NONE') AS denial_code,
           service_date, submitted_date, paid_date, billed_amount,
           CAST(coalesce(allowed_amount, 0) AS DECIMAL(10,2)) AS allowed_amount,
           CAST(coalesce(paid_amount, 0) AS DECIMAL(10,2)) AS paid_amount,
           claim_status, claim_status = 'Denied' AS is_denied
    FROM tagged WHERE rejection_reason IS NULL
),
dim_payer AS (SELECT DISTINCT payer_id, payer_name, payer_type FROM payers),
dim_provider AS (SELECT DISTINCT provider_id, provider_name, specialty, department FROM providers),
dim_cpt AS (SELECT DISTINCT cpt_code, description, category FROM cpt_codes),
dim_denial_reason AS (
    SELECT DISTINCT denial_id, denial_code, denial_category, denial_description FROM denial_reasons
    UNION ALL SELECT 0, 'NONE', 'Not Denied', 'Claim was not denied'
),
dim_date AS (
    SELECT DISTINCT date_key, day, month, month_name, quarter, year, weekday_name,
           coalesce(lower(is_weekend) = 'true', false) AS is_weekend
    FROM calendar_days
)
