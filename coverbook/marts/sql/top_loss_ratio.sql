-- The ten mart rows with the highest loss ratio.
SELECT * FROM mart_policy_performance
ORDER BY loss_ratio DESC NULLS LAST, policy_id, issue_date, state, product, face_amount, annual_premium, status
LIMIT 10
