-- The latest twelve months, led by the null month.
FROM mart_monthly_trends ORDER BY month DESC NULLS FIRST LIMIT 12
