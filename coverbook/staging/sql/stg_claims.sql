-- Every claim, once per staged row of its policy, with the first rule that it breaks.
SELECT * EXCLUDE (issue_date, policy_known), claim_issue(policy_known, issue_date) AS dq_issue
FROM claim_policy_pairs
