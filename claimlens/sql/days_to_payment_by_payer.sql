-- Average and longest days to payment per payer over paid claims with a paid date.
SELECT payer_name, paid_claims,
       sign(days) * CAST(((2 * 100 * abs(days) + paid_claims) // (2 * paid_claims)) AS DECIMAL(20,0)) * 0.01 AS avg_days_to_payment,
       max_days AS max_days_to_payment
FROM (
    SELECT p.payer_name, count(*)::BIGINT AS paid_claims, sum(f.paid_date - f.submitted_date) AS days,
           max(f.paid_date - f.submitted_date)::INTEGER AS max_days
    FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id
    WHERE f.claim_status = 'Paid' AND f.paid_date IS NOT NULL
    GROUP BY p.payer_name
)
