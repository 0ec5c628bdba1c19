-- Months that differ between the mart as of 2025 and the mart over all rows.
WITH old_flows AS (
    SELECT payment_date AS entry_date, amount AS paid_in, 0 AS paid_out, ingested_at FROM clean_payments
    UNION ALL
    SELECT reported_date, 0, paid_amount, greatest(claim.ingested_at, policy.ingested_at)
    FROM raw_claims AS claim JOIN stg_policies AS policy USING (policy_id)
    WHERE claim_issue(true, issue_date) IS NULL
), published AS (
    SELECT date_trunc('month', entry_date)::DATE AS old_month,
        total(paid_in) AS old_premiums, total(paid_out) AS old_claims
    FROM old_flows
    WHERE ingested_at IS NULL OR utc_day(ingested_at) < DATE '2025-01-01'
    GROUP BY old_month
)
SELECT month, old_premiums, old_claims, rounded_ratio(old_claims, old_premiums) AS old_loss_ratio,
    premiums AS new_premiums, claims AS new_claims, loss_ratio AS new_loss_ratio
FROM mart_monthly_trends LEFT JOIN published ON old_month IS NOT DISTINCT FROM month
WHERE premiums IS DISTINCT FROM old_premiums OR claims IS DISTINCT FROM old_claims
