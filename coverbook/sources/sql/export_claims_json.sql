-- The claims as JSON files hold them.
SELECT * EXCLUDE (ingested_at) FROM raw_claims
