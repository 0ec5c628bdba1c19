-- Policy ids with at least 0.5% of the payments that have an id.
SELECT policy_id, count(*) AS approx_payments
FROM raw_premium_payments
WHERE policy_id IS NOT NULL
GROUP BY policy_id
QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
