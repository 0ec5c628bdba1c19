-- Every payment with the first rule that it breaks.
SELECT *, coalesce(
    if(amount IS NULL, 'missing_amount', NULL),
    if(amount < 0, 'negative_amount', NULL),
    if(payment_date IS NULL, 'missing_payment_date', NULL)
) AS dq_issue
FROM raw_premium_payments
