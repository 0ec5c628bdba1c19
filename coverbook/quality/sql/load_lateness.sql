-- Clean rows loaded more than five days after their month's end, and percentiles of the wait from sorted lists.
WITH dated AS (
    SELECT 'premiums' AS dataset, payment_date AS day, amount, ingested_at FROM clean_payments
    UNION ALL
    SELECT 'claims', reported_date, paid_amount, ingested_at FROM clean_claims
)
SELECT dataset, date_trunc('month', day)::DATE AS month, count(*) AS n_rows, total(amount) AS total_amount,
    count(*) FILTER (wait > 5) AS n_late, total(CASE WHEN wait > 5 THEN amount END) AS late_amount,
    list(wait ORDER BY wait)[(95 * count(*) + 99) // 100] AS days_to_95_pct,
    list(wait ORDER BY wait)[(99 * count(*) + 99) // 100] AS days_to_99_pct
FROM (SELECT *, (utc_day(ingested_at) - last_day(day))::INTEGER AS wait FROM dated)
WHERE wait IS NOT NULL
GROUP BY dataset, month
