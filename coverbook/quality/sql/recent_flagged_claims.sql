-- The 25 flagged claims loaded last.
FROM stg_claims WHERE dq_issue NOTNULL
ORDER BY ingested_at DESC NULLS FIRST, claim_id, policy_id, loss_date, reported_date, paid_amount, cause, dq_issue
LIMIT 25
