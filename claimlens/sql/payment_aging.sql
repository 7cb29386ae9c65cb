-- Paid claims and paid dollars per aging bucket of days from submission to payment.
SELECT bucket AS payment_aging_bucket, count(*)::BIGINT AS claim_count, sum(paid_amount) AS total_paid
FROM (
    SELECT paid_amount,
           CASE WHEN paid_date - submitted_date <= 14 THEN '0-14 days'
                WHEN paid_date - submitted_date <= 30 THEN '15-30 days'
                WHEN paid_date - submitted_date <= 45 THEN '31-45 days'
                ELSE '46+ days' END AS bucket,
           CASE WHEN paid_date - submitted_date <= 14 THEN 0
                WHEN paid_date - submitted_date <= 30 THEN 1
                WHEN paid_date - submitted_date <= 45 THEN 2
                ELSE 3 END AS ord
    FROM fact WHERE claim_status = 'Paid'
)
GROUP BY bucket, ord
ORDER BY ord
