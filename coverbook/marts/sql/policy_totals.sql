-- Sums and counts for every policy id with a cash flow.
SELECT policy_id,
    sum(paid_in)::DECIMAL(28, 2) AS total_premiums, count(*) FILTER (is_payment) AS n_payments,
    sum(paid_out)::DECIMAL(28, 2) AS total_claims, count(*) FILTER (NOT is_payment) AS n_claims,
    rounded_ratio(total_claims, total_premiums) AS loss_ratio
FROM cash_flows
WHERE policy_id IS NOT NULL
GROUP BY policy_id
