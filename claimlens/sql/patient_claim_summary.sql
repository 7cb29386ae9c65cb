-- One row per patient: claims, providers, service date range, billed and denied.
SELECT patient_id, count(*)::BIGINT AS claim_count, count(DISTINCT provider_id)::BIGINT AS provider_count,
       min(service_date) AS first_service, max(service_date) AS last_service, sum(billed_amount) AS total_billed,
       count_if(is_denied)::BIGINT AS denied_claims,
       coalesce(sum(CASE WHEN is_denied THEN billed_amount END), 0) AS denied_billed
FROM fact GROUP BY patient_id
