-- The 25 flagged payments loaded last.
FROM stg_premium_payments WHERE dq_issue NOTNULL
ORDER BY ingested_at DESC NULLS FIRST, policy_id, payment_date, amount, payment_method
LIMIT 25
