-- The staged row loaded last for each policy.
SELECT * FROM stg_policies
WHERE policy_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY policy_id
    ORDER BY ingested_at DESC NULLS LAST,
        issue_date, state, product, face_amount, annual_premium, policyholder_id, status
) = 1
