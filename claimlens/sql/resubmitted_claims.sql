-- Claim ids whose standardized status changed between arrivals.
WITH s AS (
    SELECT trim(claim_id, ' ') AS claim_id, received_at,
           CASE upper(trim(claim_status, ' ')) WHEN 'PAID' THEN 'Paid' WHEN 'DENIED' THEN 'Denied'
                WHEN 'PENDING' THEN 'Pending' WHEN 'VOIDED' THEN 'Voided' END AS status
    FROM raw_claims WHERE claim_id IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY received_at, status) AS first_rank,
              row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC, status) AS last_rank
    FROM s WHERE status IS NOT NULL
)
SELECT claim_id, max(CASE WHEN first_rank = 1 THEN status END) AS first_status,
       max(CASE WHEN last_rank = 1 THEN status END) AS last_status,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT status)::BIGINT AS status_count
FROM r GROUP BY claim_id HAVING count(DISTINCT status) >= 2
