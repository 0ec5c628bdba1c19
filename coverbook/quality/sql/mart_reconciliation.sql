-- The bridge from raw totals to both marts.
WITH ends (dataset, raw_total, monthly_mart_total, policy_mart_total) AS (
    SELECT 'premiums', (SELECT total(amount) FROM raw_premium_payments),
        (SELECT total(premiums) FROM mart_monthly_trends), (SELECT total(total_premiums) FROM mart_policy_performance)
    UNION ALL
    SELECT 'claims', (SELECT total(paid_amount) FROM raw_claims),
        (SELECT total(claims) FROM mart_monthly_trends), (SELECT total(total_claims) FROM mart_policy_performance)
)
SELECT dataset, raw_total, (total(amount) - raw_total)::DECIMAL(28, 2) AS multiplied_total,
    total(CASE WHEN dq_issue IS NOT NULL THEN amount END) AS flagged_total, monthly_mart_total,
    total(CASE WHEN dq_issue IS NULL AND extra_rows IS NULL THEN amount END) AS orphan_total,
    total(CASE WHEN dq_issue IS NULL THEN amount * extra_rows END) AS repeated_total, policy_mart_total
FROM ends
LEFT JOIN staged_rows USING (dataset)
LEFT JOIN (SELECT policy_id, count(*) - 1 AS extra_rows FROM stg_policies GROUP BY policy_id) USING (policy_id)
GROUP BY dataset, raw_total, monthly_mart_total, policy_mart_total
