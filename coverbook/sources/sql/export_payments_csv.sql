-- The payments as CSV files hold them: empty text is null.
SELECT nullif(policy_id, '') AS policy_id, payment_date, amount, nullif(payment_method, '') AS payment_method
FROM raw_premium_payments
