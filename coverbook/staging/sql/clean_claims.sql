-- Staged claims without an issue.
SELECT * FROM stg_claims WHERE dq_issue IS NULL
