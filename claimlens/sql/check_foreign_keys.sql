-- Typed claims whose references do not resolve, one row per claim and reference.
SELECT claim_id, column_name, bad_value FROM (
    SELECT claim_id, 'provider_id' AS column_name, CAST(provider_id AS VARCHAR) AS bad_value FROM typed
    WHERE provider_id IS NULL OR provider_id NOT IN (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL)
    UNION ALL SELECT claim_id, 'payer_id', CAST(payer_id AS VARCHAR) FROM typed
    WHERE payer_id IS NULL OR payer_id NOT IN (SELECT payer_id FROM payers WHERE payer_id IS NOT NULL)
    UNION ALL SELECT claim_id, 'cpt_code', cpt_code FROM typed
    WHERE cpt_code IS NULL OR cpt_code NOT IN (SELECT cpt_code FROM cpt_codes WHERE cpt_code IS NOT NULL)
    UNION ALL SELECT claim_id, 'denial_code', denial_code FROM typed
    WHERE denial_code IS NOT NULL AND denial_code <> 'NONE'
      AND denial_code NOT IN (SELECT denial_code FROM denial_reasons WHERE denial_code IS NOT NULL)
    UNION ALL SELECT claim_id, 'service_date', CAST(service_date AS VARCHAR) FROM typed
    WHERE service_date IS NULL OR service_date NOT IN (SELECT date_key FROM calendar_days WHERE date_key IS NOT NULL)
)
