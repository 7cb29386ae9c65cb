-- Claims failing validation with their first failing reason (load time omitted).
SELECT claim_id, rejection_reason FROM tagged WHERE rejection_reason IS NOT NULL
