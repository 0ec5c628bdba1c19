-- The row loaded last for each claim, judged against the current policy.
SELECT claim.*, claim_issue(policy.policy_id IS NOT NULL, policy.issue_date) AS dq_issue
FROM (
    SELECT * FROM raw_claims
    WHERE claim_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY claim_id
        ORDER BY ingested_at DESC NULLS LAST, policy_id, loss_date, reported_date, paid_amount, cause
    ) = 1
) AS claim
LEFT JOIN current_policies AS policy ON policy.policy_id = claim.policy_id
