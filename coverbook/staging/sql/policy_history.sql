-- Each policy's versions and their periods.
WITH loads AS (
    SELECT *,
        to_json((issue_date, state, product, face_amount::VARCHAR, annual_premium::VARCHAR, policyholder_id, status))
        AS terms
    FROM stg_policies
    WHERE policy_id IS NOT NULL AND ingested_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY policy_id, ingested_at
        ORDER BY issue_date, state, product, face_amount, annual_premium, policyholder_id, status
    ) = 1
), openings AS (
    SELECT * FROM loads QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY policy_id ORDER BY ingested_at)
)
SELECT policy_id, (row_number() OVER in_order)::INTEGER AS version,
    issue_date, state, product, face_amount, annual_premium, policyholder_id, status,
    ingested_at AS valid_from, lead(ingested_at) OVER in_order AS valid_to
FROM openings
WINDOW in_order AS (PARTITION BY policy_id ORDER BY ingested_at)
