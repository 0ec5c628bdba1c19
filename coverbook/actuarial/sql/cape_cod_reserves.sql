-- Reserves from earned premium and the loss ratio of all reported shares.
WITH premiums AS (
    SELECT date_trunc('quarter', month)::DATE AS loss_quarter, total(earned) AS premium
    FROM earned_premium_by_month WHERE month <= DATE '2025-06-30' GROUP BY ALL
), quarters AS (
    SELECT loss_quarter, coalesce(premium, 0) AS earned, coalesce(paid_to_date, 0) AS paid_to_date,
        1 / coalesce((
            SELECT product(factor) FROM development_factors
            WHERE lag_quarters >= date_diff('quarter', loss_quarter, DATE '2025-06-30')
        ), 1) AS reported_share,
        coalesce(reserve, 0) AS chain_ladder_reserve
    FROM premiums FULL JOIN chain_ladder_reserves USING (loss_quarter)
)
SELECT loss_quarter, earned, paid_to_date, reported_share,
    sum(paid_to_date) OVER () / nullif(sum(earned * reported_share) OVER (), 0) AS expected_loss_ratio,
    expected_loss_ratio * earned * (1 - reported_share) AS reserve, chain_ladder_reserve
FROM quarters
