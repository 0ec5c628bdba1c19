-- Candidate policies for each distinct orphan, found by trying every policy with the right installment.
WITH tried AS (
    SELECT orphan.*, named.policy_id AS by_id, count(due.policy_id) AS n_due, min(due.policy_id) AS by_schedule
    FROM (SELECT policy_id, payment_date, amount, count(*) AS n_payments FROM orphans GROUP BY ALL) AS orphan
    LEFT JOIN current_policies AS named ON named.policy_id = upper(trim(orphan.policy_id, ' '))
    LEFT JOIN current_policies AS due ON twelfth(due.annual_premium) = orphan.amount
        AND orphan.payment_date - due.issue_date >= -3 AND (orphan.payment_date - due.issue_date + 3) % 30 <= 6
    GROUP BY ALL
)
SELECT policy_id, payment_date, amount, n_payments,
    CASE WHEN by_id IS NOT NULL THEN 'id' WHEN n_due > 0 THEN 'schedule' END AS match_rule,
    if(by_id IS NOT NULL, 1, n_due) AS n_candidates,
    coalesce(by_id, if(n_due = 1, by_schedule, NULL)) AS suggested_policy_id
FROM tried
