-- Every policy in force projected by itself over 120 periods, at 4% a year.
WITH in_force AS (
    SELECT policy_id, product, annual_premium, (DATE '2025-06-30' - issue_date) // 30 AS duration
    FROM current_policies WHERE status = 'Inforce' AND annual_premium > 0 AND issue_date < DATE '2025-07-01'
), tails AS (
    SELECT product, max(duration) AS last_known, sum(n_ended) / sum(n_at_risk) AS rate
    FROM persistency_curve GROUP BY ALL
), ratios AS (
    SELECT product, sum(total_claims) / sum(total_premiums) AS ratio
    FROM deduplicated_policy_performance WHERE total_premiums > 0 GROUP BY ALL
), projected AS (
    SELECT p.*, t, ratio, product(1 - coalesce(n_ended / n_at_risk, if(p.duration + t > last_known, rate, 0)))
        OVER (PARTITION BY policy_id ORDER BY t) AS surviving
    FROM (SELECT *, unnest(range(1, 121)) AS t FROM in_force) AS p
    JOIN tails ON tails.product IS NOT DISTINCT FROM p.product
    LEFT JOIN ratios ON ratios.product IS NOT DISTINCT FROM p.product
    LEFT JOIN persistency_curve AS c ON c.product IS NOT DISTINCT FROM p.product AND c.duration = p.duration + t
)
SELECT policy_id, product, duration, sum(surviving) AS expected_periods,
    sum(surviving * annual_premium / 12 * pow(1.04, -30 * t / 365)) AS pv_premiums, pv_premiums * ratio AS pv_claims
FROM projected GROUP BY policy_id, product, duration, ratio
