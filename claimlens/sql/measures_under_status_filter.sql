-- Payer measures under a status slicer of Denied; paid and pending counts ignore the slicer.
SELECT p.payer_name, count_if(f.claim_status IN ('Denied'))::BIGINT AS total_claims,
       count_if(f.claim_status IN ('Denied') AND f.is_denied)::BIGINT AS denied_claims,
       count_if(f.claim_status = 'Paid')::BIGINT AS paid_claims, count_if(f.claim_status = 'Pending')::BIGINT AS pending_claims,
       avg(CASE WHEN f.claim_status IN ('Denied') AND f.claim_status = 'Paid' AND f.paid_date IS NOT NULL
                THEN f.paid_date - f.submitted_date END)::DOUBLE AS avg_days_to_payment
FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id
GROUP BY p.payer_name
HAVING count_if(f.claim_status IN ('Denied')) > 0
