-- Payments above ten times their policy's lower median.
WITH paid AS (SELECT * FROM clean_payments WHERE amount > 0),
usual AS (
    SELECT policy_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS usual_amount, count(*) AS n_payments
    FROM paid GROUP BY policy_id
)
SELECT * FROM paid JOIN usual USING (policy_id) WHERE n_payments >= 6 AND amount > 10 * usual_amount::DECIMAL(28, 2)
