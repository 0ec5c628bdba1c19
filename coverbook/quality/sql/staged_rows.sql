-- Staged payments and claims under common column names.
SELECT 'premiums' AS dataset, dq_issue, policy_id, NULL AS claim_id, payment_date AS event_date, amount, ingested_at
FROM stg_premium_payments
UNION ALL
SELECT 'claims', dq_issue, policy_id, claim_id, loss_date, paid_amount, ingested_at FROM stg_claims
