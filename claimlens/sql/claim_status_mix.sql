-- Claims and billed dollars per status with each status's share of claims.
SELECT claim_status, claim_count, total_billed,
       CAST(((20000 * claim_count + total) // (2 * total)) AS DECIMAL(20,0)) * 0.01 AS pct_of_claims
FROM (
    SELECT claim_status, count(*)::BIGINT AS claim_count, sum(billed_amount) AS total_billed,
           sum(count(*)) OVER () AS total
    FROM fact GROUP BY claim_status
)
