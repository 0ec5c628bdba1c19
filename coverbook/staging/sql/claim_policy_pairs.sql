-- Every claim beside each staged row of its policy.
SELECT claim.*, policy.issue_date, policy.policy_id IS NOT NULL AS policy_known
FROM raw_claims AS claim
LEFT JOIN stg_policies AS policy ON policy.policy_id = claim.policy_id
