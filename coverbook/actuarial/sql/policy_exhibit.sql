-- Movements of paying policies per product and month. Opening and closing numbers are counted, not rolled forward.
WITH spells AS (
    SELECT product, first_payment_date AS begins, last_payment_date + 61 AS ends,
        row_number() OVER (PARTITION BY policy_id ORDER BY first_payment_date) AS spell
    FROM payment_spells JOIN current_policies USING (policy_id)
    WHERE issue_date IS NULL OR last_payment_date + 61 > issue_date
), months AS (
    SELECT product, unnest(range(date_trunc('month', min(begins)), DATE '2025-07-01', INTERVAL 1 MONTH))::DATE AS month
    FROM spells GROUP BY product
)
SELECT months.product, month,
    count(*) FILTER (begins < month AND ends >= month) AS n_opening,
    count(*) FILTER (date_trunc('month', begins) = month AND spell = 1) AS n_started,
    count(*) FILTER (date_trunc('month', begins) = month AND spell > 1) AS n_reinstated,
    count(*) FILTER (date_trunc('month', ends) = month) AS n_lapsed,
    count(*) FILTER (begins <= last_day(month) AND ends > last_day(month)) AS n_closing
FROM months JOIN spells ON spells.product IS NOT DISTINCT FROM months.product
GROUP BY months.product, month
