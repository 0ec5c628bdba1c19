-- The policy mart with every policy, payment and claim taken once.
WITH paid AS (SELECT DISTINCT policy_id, payment_date, amount FROM clean_payments),
claimed AS (SELECT * FROM current_claims WHERE dq_issue IS NULL)
SELECT *, rounded_ratio(total_claims, total_premiums) AS loss_ratio
FROM (
    SELECT * EXCLUDE (policyholder_id, ingested_at),
        (SELECT total(amount) FROM paid WHERE policy_id = policy.policy_id) AS total_premiums,
        (SELECT count(*) FROM paid WHERE policy_id = policy.policy_id) AS n_payments,
        (SELECT total(paid_amount) FROM claimed WHERE policy_id = policy.policy_id) AS total_claims,
        (SELECT count(*) FROM claimed WHERE policy_id = policy.policy_id) AS n_claims
    FROM current_policies AS policy
)
