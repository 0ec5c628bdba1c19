-- Claims with more than one amount, from sorted lists of their amounts.
SELECT claim_id, count(*) AS n_rows, min(ingested_at) AS first_loaded, max(ingested_at) AS last_loaded,
    list(paid_amount ORDER BY ingested_at NULLS FIRST, paid_amount)[1] AS first_amount,
    list(paid_amount ORDER BY ingested_at DESC NULLS LAST, paid_amount)[1] AS latest_amount,
    (latest_amount::DECIMAL(28, 2) - first_amount)::DECIMAL(28, 2) AS change
FROM raw_claims
WHERE claim_id IS NOT NULL AND paid_amount IS NOT NULL
GROUP BY claim_id
HAVING count(DISTINCT paid_amount) > 1
