-- Each product's gapless months with sums over twelve months.
WITH active AS (
    SELECT product, date_trunc('month', entry_date)::DATE AS month, sum(paid_in) AS paid_in, sum(paid_out) AS paid_out
    FROM cash_flows JOIN current_policies USING (policy_id)
    WHERE entry_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT product, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM active GROUP BY product
)
SELECT calendar.product, calendar.month,
    total(CASE WHEN active.month = calendar.month THEN paid_in END) AS premiums,
    total(CASE WHEN active.month = calendar.month THEN paid_out END) AS claims,
    total(paid_in) AS premiums_12m, total(paid_out) AS claims_12m,
    rounded_ratio(claims_12m, premiums_12m) AS loss_ratio_12m
FROM calendar
LEFT JOIN active ON active.product IS NOT DISTINCT FROM calendar.product
    AND date_diff('month', active.month, calendar.month) BETWEEN 0 AND 11
GROUP BY calendar.product, calendar.month
