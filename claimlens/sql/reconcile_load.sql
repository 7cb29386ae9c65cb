-- One audit row accounting for every claim of a first load.
SELECT raw_rows, distinct_claim_ids, loaded_to_fact, quarantined,
       distinct_claim_ids - loaded_to_fact - quarantined AS unaccounted_for
FROM (
    SELECT (SELECT count(*) FROM raw_claims)::BIGINT AS raw_rows,
           (SELECT count(*) FROM deduped)::BIGINT AS distinct_claim_ids,
           (SELECT count(*) FROM fact)::BIGINT AS loaded_to_fact,
           (SELECT count(*) FROM tagged WHERE rejection_reason IS NOT NULL)::BIGINT AS quarantined
)
