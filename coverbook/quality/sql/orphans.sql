-- Clean payments of no known policy.
SELECT * FROM clean_payments ANTI JOIN raw_policies USING (policy_id)
