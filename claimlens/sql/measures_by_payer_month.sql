-- Core dashboard measures per payer and service month.
SELECT p.payer_name, d.year, d.month, count(*)::BIGINT AS total_claims, count_if(f.is_denied)::BIGINT AS denied_claims,
       count_if(f.is_denied) / count(*) AS denial_rate,
       count_if(f.claim_status = 'Paid')::BIGINT AS paid_claims, count_if(f.claim_status = 'Pending')::BIGINT AS pending_claims,
       sum(f.billed_amount) AS total_billed,
       coalesce(sum(CASE WHEN f.is_denied THEN f.billed_amount END), 0) AS total_denied_billed,
       sum(f.paid_amount) AS total_paid,
       avg(CASE WHEN f.claim_status = 'Paid' AND f.paid_date IS NOT NULL THEN f.paid_date - f.submitted_date END) AS avg_days_to_payment,
       CASE WHEN count(*) >= 50 THEN count_if(f.is_denied) / count(*) END AS rate_min_volume
FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id JOIN dim_date d ON f.service_date = d.date_key
GROUP BY p.payer_name, d.year, d.month
