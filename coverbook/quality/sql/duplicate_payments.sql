-- Clean payments that share policy, date and amount.
SELECT policy_id, payment_date, amount, count(*) AS n_rows, count(DISTINCT payment_method) AS n_methods,
    min(ingested_at) AS first_loaded, max(ingested_at) AS last_loaded,
    (sum(amount) - amount)::DECIMAL(28, 2) AS excess_amount
FROM clean_payments
WHERE policy_id IS NOT NULL
GROUP BY policy_id, payment_date, amount
HAVING n_rows > 1
