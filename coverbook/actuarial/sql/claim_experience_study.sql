-- Exposure and claims by product and year, from a list of every covered day.
WITH covered AS (
    SELECT policy_id, product,
        unnest(range(issue_date, least(paid_until, DATE '2025-07-01'), INTERVAL 1 DAY))::DATE AS day
    FROM current_policies
    JOIN (SELECT policy_id, max(payment_date) + 30 AS paid_until FROM clean_payments GROUP BY policy_id)
        USING (policy_id)
), losses AS (
    SELECT policy_id, loss_date AS day, count(*) AS n, sum(paid_amount) AS paid
    FROM current_claims WHERE dq_issue IS NULL GROUP BY ALL
)
SELECT product, year(day)::INTEGER AS calendar_year, count(DISTINCT policy_id) AS n_policies, count(*) AS exposure_days,
    coalesce(sum(n), 0)::BIGINT AS n_claims, total(paid) AS total_claims,
    365250::DOUBLE * n_claims / exposure_days AS claims_per_1000_years
FROM covered LEFT JOIN losses USING (policy_id, day)
GROUP BY product, calendar_year
