-- Current policies rolled up to their holders.
SELECT *, rounded_ratio(total_claims, total_premiums) AS loss_ratio
FROM (
    SELECT policyholder_id, count(*) AS n_policies, count(*) FILTER (status = 'Inforce') AS n_inforce,
        total(CASE WHEN status = 'Inforce' THEN face_amount END) AS inforce_face_amount,
        total(total_premiums) AS total_premiums, total(total_claims) AS total_claims
    FROM current_policies LEFT JOIN policy_totals USING (policy_id)
    GROUP BY policyholder_id
)
