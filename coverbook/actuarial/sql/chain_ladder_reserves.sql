-- Volume-weighted chain ladder without a tail.
WITH diagonal AS (
    SELECT loss_quarter, max(lag_quarters) AS last_lag, total(paid) AS paid_to_date
    FROM claims_triangle GROUP BY loss_quarter
)
SELECT loss_quarter, paid_to_date, coalesce(product(factor), 1) AS factor_to_ultimate,
    paid_to_date * factor_to_ultimate AS ultimate, ultimate - paid_to_date AS reserve
FROM diagonal LEFT JOIN development_factors ON lag_quarters >= last_lag
GROUP BY loss_quarter, paid_to_date
