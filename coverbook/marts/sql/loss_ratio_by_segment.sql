-- The policy mart by every subset of state, product and status.
SELECT *, rounded_ratio(total_claims, total_premiums) AS loss_ratio
FROM (
    SELECT grouping(state) = 0 AS by_state, grouping(product) = 0 AS by_product, grouping(status) = 0 AS by_status,
        state, product, status, count(*) AS n_rows, count(DISTINCT policy_id) AS n_policies,
        total(total_premiums) AS total_premiums, total(total_claims) AS total_claims
    FROM mart_policy_performance
    GROUP BY CUBE (state, product, status)
)
WHERE n_rows > 0
