-- The row counts of staging and the marts.
SELECT 'stg_policies' AS table_name, count(*) AS n, NULL::BIGINT AS n_flagged FROM stg_policies
UNION ALL SELECT 'stg_premium_payments', count(*), count(dq_issue) FROM stg_premium_payments
UNION ALL SELECT 'stg_claims', count(*), count(dq_issue) FROM stg_claims
UNION ALL SELECT 'mart_policy_performance', count(*), NULL FROM mart_policy_performance
UNION ALL SELECT 'mart_monthly_trends', count(*), NULL FROM mart_monthly_trends
