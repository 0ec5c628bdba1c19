-- The whole policy mart, marking the policies that rows loaded since May 2025 mention.
WITH loaded AS (
    SELECT policy_id, ingested_at FROM raw_policies
    UNION ALL SELECT policy_id, ingested_at FROM raw_premium_payments
    UNION ALL SELECT policy_id, ingested_at FROM raw_claims
)
SELECT *, EXISTS (
    FROM loaded WHERE policy_id IS NOT DISTINCT FROM mart.policy_id AND utc_day(ingested_at) >= DATE '2025-05-01'
) AS refreshed
FROM mart_policy_performance AS mart
