-- The volume-weighted factor from each lag to the next.
SELECT this.lag_quarters, sum(next.cumulative_paid)::DOUBLE / nullif(sum(this.cumulative_paid), 0)::DOUBLE AS factor
FROM claims_triangle AS this
JOIN claims_triangle AS next ON next.loss_quarter = this.loss_quarter AND next.lag_quarters = this.lag_quarters + 1
GROUP BY this.lag_quarters
