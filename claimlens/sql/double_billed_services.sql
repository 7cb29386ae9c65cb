-- Services that more than one claim bills.
SELECT patient_id, provider_id, cpt_code, service_date, count(*) AS claim_count, count(*) FILTER (is_denied) AS denied_claims,
       sum(billed_amount) AS total_billed, sum(paid_amount) - max(paid_amount) AS excess_paid
FROM fact WHERE claim_status <> 'Voided'
GROUP BY ALL HAVING count(*) > 1
