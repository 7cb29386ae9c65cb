-- Each provider's share of claims and billed dollars per payer type.
SELECT provider_id, provider_name, payer_type, claim_count, billed,
       claim_count / sum(claim_count) OVER (PARTITION BY provider_id) AS claim_share,
       CAST(billed AS DOUBLE) / CAST(sum(billed) OVER (PARTITION BY provider_id) AS DOUBLE) AS billed_share
FROM (
    SELECT f.provider_id, v.provider_name, p.payer_type, count(*)::BIGINT AS claim_count, sum(f.billed_amount) AS billed
    FROM fact f JOIN dim_payer p ON f.payer_id = p.payer_id JOIN dim_provider v ON f.provider_id = v.provider_id
    GROUP BY f.provider_id, v.provider_name, p.payer_type
)
