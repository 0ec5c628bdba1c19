-- Orphan payments per policy id.
SELECT policy_id, count(*) AS n_payments, total(amount) AS total_amount,
    min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date
FROM orphans
GROUP BY policy_id
