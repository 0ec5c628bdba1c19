-- Exact percentiles of size and delay by cause, read from sorted lists.
WITH sorted AS (
    SELECT CASE lower(trim(cause, ' '))
            WHEN 'natural' THEN 'Natural' WHEN 'accident' THEN 'Accident' WHEN 'illness' THEN 'Illness'
            WHEN 'other' THEN 'Other' ELSE 'Unclassified'
        END AS cause_group,
        count(*) AS n_claims, total(paid_amount) AS total_claims, list_sort(list(paid_amount)) AS paid,
        list_sort(list((reported_date - loss_date)::INTEGER) FILTER (reported_date - loss_date IS NOT NULL)) AS delays
    FROM clean_claims
    GROUP BY cause_group
)
SELECT cause_group, n_claims, total_claims,
    paid[(50 * len(paid) + 99) // 100] AS median_paid, paid[(95 * len(paid) + 99) // 100] AS p95_paid,
    delays[(50 * len(delays) + 99) // 100] AS median_delay_days,
    delays[(95 * len(delays) + 99) // 100] AS p95_delay_days
FROM sorted
