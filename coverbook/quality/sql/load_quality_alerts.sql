-- Each day's flagged share against the 28 days before.
WITH daily AS (
    SELECT dataset, utc_day(ingested_at) AS load_date, count(*) AS n_rows, count(dq_issue) AS n_flagged
    FROM staged_rows WHERE ingested_at IS NOT NULL GROUP BY ALL
)
SELECT *,
    n_flagged >= 3 AND base_rows > 0 AND n_flagged::HUGEINT * base_rows > 3 * base_flagged::HUGEINT * n_rows AS alert
FROM (
    SELECT today.*, coalesce(sum(base.n_rows), 0)::BIGINT AS base_rows,
        coalesce(sum(base.n_flagged), 0)::BIGINT AS base_flagged
    FROM daily AS today
    LEFT JOIN daily AS base ON base.dataset = today.dataset AND today.load_date - base.load_date BETWEEN 1 AND 28
    GROUP BY ALL
)
