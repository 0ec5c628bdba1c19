-- Policies with state and status normalized and equal rows merged.
SELECT DISTINCT * REPLACE (
    upper(state) AS state,
    CASE WHEN status = '' THEN '' ELSE array_to_string(
        [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(status, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+')], ''
    ) END AS status
)
FROM raw_policies
