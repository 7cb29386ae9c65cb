-- Billed, allowed and paid dollars per payer on paid claims, with allowed and paid ratios.
SELECT payer_name, paid_claims, billed, allowed, paid,
       CAST(allowed AS DOUBLE) / CAST(billed AS DOUBLE) AS allowed_ratio,
       CAST(paid AS DOUBLE) / CAST(billed AS DOUBLE) AS paid_ratio
FROM (
    SELECT p.payer_name, count(*)::BIGINT AS paid_claims, sum(f.billed_amount) AS billed,
           sum(f.allowed_amount) AS allowed, sum(f.paid_amount) AS paid
    FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id
    WHERE f.claim_status = 'Paid'
    GROUP BY p.payer_name
)
