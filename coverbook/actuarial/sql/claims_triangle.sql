-- Clean claims by quarter of loss and reporting lag, valued at the end of June 2025.
WITH known AS (
    SELECT date_trunc('quarter', loss_date)::DATE AS loss_quarter, paid_amount,
        date_diff('month', loss_quarter, reported_date) // 3 AS lag_quarters
    FROM clean_claims
    WHERE loss_date <= reported_date AND reported_date <= DATE '2025-06-30'
), cells AS (
    SELECT loss_quarter,
        unnest(generate_series(0, date_diff('month', loss_quarter, DATE '2025-06-30') // 3)) AS lag_quarters
    FROM (SELECT DISTINCT loss_quarter FROM known)
)
SELECT loss_quarter, lag_quarters::INTEGER AS lag_quarters, count(paid_amount) AS n_claims, total(paid_amount) AS paid,
    (sum(paid) OVER (PARTITION BY loss_quarter ORDER BY lag_quarters))::DECIMAL(28, 2) AS cumulative_paid
FROM cells LEFT JOIN known USING (loss_quarter, lag_quarters)
GROUP BY loss_quarter, lag_quarters
