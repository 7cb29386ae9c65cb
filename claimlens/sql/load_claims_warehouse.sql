-- The fact table: accepted claims with defaults, keyed 1..n in claim_id order.
SELECT row_number() OVER (ORDER BY claim_id)::BIGINT AS claim_key, * FROM fact ORDER BY claim_key
