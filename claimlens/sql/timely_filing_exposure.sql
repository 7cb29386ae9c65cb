-- Claims submitted more than 90 days after service, per payer.
SELECT p.payer_name, count(*)::BIGINT AS total_claims,
       count_if(f.submitted_date - f.service_date > 90)::BIGINT AS late_claims,
       count_if(f.submitted_date - f.service_date > 90 AND f.is_denied)::BIGINT AS late_denied,
       coalesce(sum(CASE WHEN f.submitted_date - f.service_date > 90 THEN f.billed_amount END), 0) AS late_billed,
       count_if(f.submitted_date - f.service_date > 90) / count(*) AS late_share
FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id
GROUP BY p.payer_name
