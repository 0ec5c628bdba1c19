-- The policy mart as CSV files hold it: empty text is null.
SELECT * REPLACE (
    nullif(policy_id, '') AS policy_id, nullif(state, '') AS state,
    nullif(product, '') AS product, nullif(status, '') AS status
)
FROM mart_policy_performance
