-- Received, earned and unearned premium, from a list of every day paid for. Sums are in thirtieths of a cent.
WITH days AS (
    SELECT payment_date, sum(amount) AS amount, (sum(amount) * 100)::HUGEINT AS cents, unnest(range(30)) AS day
    FROM clean_payments GROUP BY payment_date
), months AS (
    SELECT date_trunc('month', payment_date + day::INTEGER)::DATE AS month,
        total(CASE WHEN day = 0 THEN amount END) AS received, sum(cents) AS earned_parts
    FROM days GROUP BY month
)
SELECT month, received, (((earned_parts + 15) // 30)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS earned,
    (((sum((received * 3000)::HUGEINT - earned_parts) OVER (ORDER BY month) + 15) // 30)::DECIMAL(30, 0)
        * 0.01)::DECIMAL(28, 2) AS unearned
FROM months
