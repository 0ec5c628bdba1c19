-- Cash flows by year of issue and policy year.
WITH cohorts AS (
    SELECT year(issue_date)::INTEGER AS issue_year,
        (greatest(entry_date - issue_date, 0) // 365 + 1)::INTEGER AS policy_year,
        count(DISTINCT policy_id) FILTER (is_payment) AS n_paying_policies,
        total(paid_in) AS premiums, total(paid_out) AS claims
    FROM cash_flows JOIN current_policies USING (policy_id)
    WHERE entry_date IS NOT NULL AND issue_date IS NOT NULL
    GROUP BY issue_year, policy_year
)
SELECT * EXCLUDE (all_claims, all_premiums), rounded_ratio(all_claims, all_premiums) AS cumulative_loss_ratio
FROM (
    SELECT *, sum(claims) OVER so_far AS all_claims, sum(premiums) OVER so_far AS all_premiums
    FROM cohorts WINDOW so_far AS (PARTITION BY issue_year ORDER BY policy_year)
)
