-- What each policy in force owed and paid before July 2025.
SELECT policy.policy_id, twelfth(annual_premium) AS installment,
    len(range(issue_date, DATE '2025-07-01', INTERVAL 30 DAY))::INTEGER AS n_due,
    (installment::DECIMAL(28, 2) * n_due)::DECIMAL(28, 2) AS amount_due, total(amount) AS amount_paid,
    max(payment_date) AS last_payment_date, (amount_due - amount_paid)::DECIMAL(28, 2) AS arrears
FROM current_policies AS policy
LEFT JOIN clean_payments AS payment ON payment.policy_id = policy.policy_id AND payment_date < DATE '2025-07-01'
WHERE status = 'Inforce' AND annual_premium > 0 AND issue_date < DATE '2025-07-01'
GROUP BY policy.policy_id, annual_premium, issue_date
