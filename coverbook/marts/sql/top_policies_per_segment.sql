-- The ten highest loss ratios of each state and product.
SELECT state, product,
    (row_number() OVER (PARTITION BY state, product ORDER BY loss_ratio DESC, policy_id))::INTEGER AS place,
    policy_id, total_premiums, total_claims, loss_ratio
FROM current_policies JOIN policy_totals USING (policy_id)
WHERE total_premiums > 0
QUALIFY place <= 10
