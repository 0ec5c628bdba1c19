-- Every staged policy row with the totals of its id.
SELECT policy.* EXCLUDE (policyholder_id, ingested_at), coalesce(COLUMNS('^(total|n)_.*'), 0) AS '\0', loss_ratio
FROM stg_policies AS policy
LEFT JOIN policy_totals USING (policy_id)
