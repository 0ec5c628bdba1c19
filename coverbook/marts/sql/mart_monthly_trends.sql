-- Cash flows per month.
SELECT date_trunc('month', entry_date)::DATE AS month,
    sum(paid_in)::DECIMAL(28, 2) AS premiums, sum(paid_out)::DECIMAL(28, 2) AS claims,
    rounded_ratio(claims, premiums) AS loss_ratio
FROM cash_flows
GROUP BY month
ORDER BY month NULLS LAST
