-- For each rule, the rows that break it and the rows labelled with it.
WITH broken AS (
    SELECT 'premiums' AS dataset, count(*) AS n_rows,
        unnest(['missing_amount', 'negative_amount', 'missing_payment_date']) AS rule,
        unnest([count(*) - count(amount), count(*) FILTER (amount < 0), count(*) - count(payment_date)]) AS n_violations
    FROM raw_premium_payments
    UNION ALL
    SELECT 'claims', count(*),
        unnest(['missing_paid_amount', 'negative_paid_amount', 'unknown_policy_id', 'loss_before_issue']),
        unnest([
            count(*) - count(paid_amount), count(*) FILTER (paid_amount < 0),
            count(*) FILTER (NOT policy_known), count(*) FILTER (loss_date < issue_date)
        ])
    FROM claim_policy_pairs
)
SELECT broken.dataset, rule, n_rows, n_violations, coalesce(n, 0) AS n_labelled
FROM broken LEFT JOIN dq_summary ON dq_issue = rule
