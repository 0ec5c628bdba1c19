-- Each policy's cash flows per day with running sums.
SELECT policy_id, entry_date, total(paid_in) AS premiums, total(paid_out) AS claims,
    (sum(sum(paid_in)) OVER so_far)::DECIMAL(28, 2) AS running_premiums,
    (sum(sum(paid_out)) OVER so_far)::DECIMAL(28, 2) AS running_claims,
    (running_premiums - running_claims)::DECIMAL(28, 2) AS balance
FROM cash_flows
WHERE policy_id IS NOT NULL AND entry_date IS NOT NULL
GROUP BY policy_id, entry_date
WINDOW so_far AS (PARTITION BY policy_id ORDER BY entry_date)
