-- Each claim judged against its policy as known at load time and as known now.
SELECT claim_id, claim.policy_id, loss_date, paid_amount, claim.ingested_at, past.version AS policy_version,
    claim_issue(past.policy_id IS NOT NULL, past.issue_date) AS issue_at_load,
    claim_issue(present.policy_id IS NOT NULL, present.issue_date) AS issue_now
FROM raw_claims AS claim
LEFT JOIN policy_history AS past ON past.policy_id = claim.policy_id
    AND past.valid_from <= claim.ingested_at AND (past.valid_to IS NULL OR past.valid_to > claim.ingested_at)
LEFT JOIN current_policies AS present ON present.policy_id = claim.policy_id
