-- Policies whose clean current claims exceed the face amount.
WITH running AS (
    SELECT policy_id, face_amount, claim_id, paid_amount,
        sum(paid_amount) OVER in_order AS so_far, row_number() OVER in_order AS place
    FROM current_claims JOIN current_policies USING (policy_id)
    WHERE dq_issue IS NULL
    WINDOW in_order AS (PARTITION BY policy_id ORDER BY reported_date NULLS LAST, claim_id)
)
SELECT policy_id, face_amount, count(*) AS n_claims, total(paid_amount) AS total_claims,
    (total_claims - face_amount)::DECIMAL(28, 2) AS excess_amount,
    arg_min(claim_id, place) FILTER (so_far > face_amount) AS crossing_claim_id
FROM running
GROUP BY policy_id, face_amount
HAVING total_claims > face_amount
