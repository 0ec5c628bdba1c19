-- Policy ids with several staged rows. A list makes null a value that can be counted.
SELECT *, n_raw_claims * (n_rows - 1) AS extra_claim_rows
FROM (
    SELECT policy_id, count(*) AS n_rows,
        concat_ws(',',
            if(count(DISTINCT [issue_date]) > 1, 'issue_date', NULL),
            if(count(DISTINCT [state]) > 1, 'state', NULL),
            if(count(DISTINCT [product]) > 1, 'product', NULL),
            if(count(DISTINCT [face_amount]) > 1, 'face_amount', NULL),
            if(count(DISTINCT [annual_premium]) > 1, 'annual_premium', NULL),
            if(count(DISTINCT [policyholder_id]) > 1, 'policyholder_id', NULL),
            if(count(DISTINCT [status]) > 1, 'status', NULL),
            if(count(DISTINCT [ingested_at]) > 1, 'ingested_at', NULL)
        ) AS differing_columns,
        (SELECT count(*) FROM raw_claims WHERE policy_id = policy.policy_id) AS n_raw_claims
    FROM stg_policies AS policy
    WHERE policy_id IS NOT NULL
    GROUP BY policy_id
)
WHERE n_rows > 1
