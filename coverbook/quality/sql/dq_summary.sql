-- Flagged rows per dataset and issue.
SELECT dataset, dq_issue, count(dq_issue) AS n
FROM staged_rows
GROUP BY ALL
HAVING n > 0
ORDER BY dataset, n DESC, dq_issue
