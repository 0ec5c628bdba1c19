-- The fifteen highest loss ratios. Only paying policies have one.
FROM mart_policy_performance
SELECT policy_id, product, state, status, total_premiums, total_claims, loss_ratio
WHERE loss_ratio IS NOT NULL
ORDER BY loss_ratio DESC, policy_id, product, state, status
LIMIT 15
