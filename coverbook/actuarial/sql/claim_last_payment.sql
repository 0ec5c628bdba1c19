-- Each claim with its policy's last payment day up to the loss.
WITH days AS (
    SELECT policy_id, payment_date, total(amount) AS paid,
        sum(paid) OVER (PARTITION BY policy_id ORDER BY payment_date) AS so_far
    FROM clean_payments GROUP BY policy_id, payment_date
)
SELECT claim_id, claim.policy_id, loss_date, paid_amount, payment_date AS last_payment_date, paid AS last_day_amount,
    (loss_date - payment_date)::INTEGER AS days_since_payment, coalesce(so_far, 0)::DECIMAL(28, 2) AS premiums_to_loss
FROM raw_claims AS claim ASOF LEFT JOIN days ON days.policy_id = claim.policy_id AND loss_date >= payment_date
