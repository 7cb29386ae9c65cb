-- Claim ids arriving more than once, with distinct versions, files and arrival span.
SELECT trim(claim_id, ' ') AS claim_id, count(*)::BIGINT AS row_count,
       count(DISTINCT row(patient_id, provider_id, payer_id, cpt_code, denial_code, service_date, submitted_date,
                          paid_date, billed_amount, allowed_amount, paid_amount, claim_status))::BIGINT AS versions,
       count(DISTINCT row(patient_id, provider_id, payer_id, cpt_code, denial_code, service_date, submitted_date,
                          paid_date, billed_amount, allowed_amount, paid_amount, claim_status)) = 1 AS exact_only,
       count(DISTINCT source_file)::BIGINT AS file_count, min(received_at) AS first_received, max(received_at) AS last_received
FROM raw_claims WHERE claim_id IS NOT NULL
GROUP BY trim(claim_id, ' ') HAVING count(*) >= 2
