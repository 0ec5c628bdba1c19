-- Payments with a date and an amount of zero or more.
SELECT * FROM raw_premium_payments WHERE payment_date IS NOT NULL AND amount >= 0
