-- Clean payments and clean claims in one list.
SELECT policy_id, payment_date AS entry_date, true AS is_payment, amount AS paid_in, 0 AS paid_out FROM clean_payments
UNION ALL
SELECT policy_id, reported_date, false, 0, paid_amount FROM clean_claims
