-- Kaplan-Meier survival per product in thirty-day periods.
WITH lives AS (
    SELECT product, coalesce(status IN ('Lapsed', 'Surrendered', 'Cancelled'), false) AS ended,
        ((if(ended, greatest(last_paid, issue_date), DATE '2025-06-30') - issue_date) // 30)::INTEGER AS duration
    FROM current_policies
    LEFT JOIN (
        SELECT policy_id, max(payment_date) AS last_paid
        FROM clean_payments WHERE payment_date < DATE '2025-07-01' GROUP BY ALL
    ) USING (policy_id)
    WHERE issue_date < DATE '2025-07-01'
), exits AS (
    SELECT product, duration, (sum(count(*)) OVER (PARTITION BY product ORDER BY duration DESC))::BIGINT AS n_at_risk,
        count(*) FILTER (ended) AS n_ended, count(*) FILTER (NOT ended) AS n_censored
    FROM lives GROUP BY product, duration
)
SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY product ORDER BY duration) AS survival FROM exits
