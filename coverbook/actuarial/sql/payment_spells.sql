-- Spells of payments at most sixty days apart.
WITH days AS (
    SELECT policy_id, payment_date, count(*) AS n, sum(amount) AS amount,
        payment_date - lag(payment_date) OVER (PARTITION BY policy_id ORDER BY payment_date) AS gap
    FROM clean_payments WHERE policy_id IS NOT NULL GROUP BY policy_id, payment_date
), numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 60) OVER (PARTITION BY policy_id ORDER BY payment_date) AS spell FROM days
)
SELECT policy_id, spell::INTEGER AS spell,
    min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date,
    sum(n)::BIGINT AS n_payments, total(amount) AS total_amount, (max(gap) FILTER (gap > 60))::INTEGER AS gap_days
FROM numbered
GROUP BY policy_id, spell
