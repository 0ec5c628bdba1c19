-- Nulls, distinct values, blanks and ranges of every raw column.
WITH declared AS (
    SELECT 'raw_policies' AS table_name, column_name, column_type FROM (DESCRIBE raw_policies)
    UNION ALL SELECT 'raw_premium_payments', column_name, column_type FROM (DESCRIBE raw_premium_payments)
    UNION ALL SELECT 'raw_claims', column_name, column_type FROM (DESCRIBE raw_claims)
), cells AS (
    SELECT 'raw_policies' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_policies) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_premium_payments', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_premium_payments)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_claims', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_claims) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT declared.*, cells.table_name AS present, cell,
        CASE WHEN column_type = 'VARCHAR' THEN cell END AS text,
        CASE WHEN column_type = 'DATE' THEN cell::DATE
            WHEN column_type LIKE 'TIME%' THEN utc_day(cell::TIMESTAMPTZ) END AS day,
        CASE WHEN column_type LIKE 'DECIMAL%' THEN cell::DECIMAL(18, 2) END AS amount
    FROM declared LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, count(present) AS n_rows, count(present) - count(cell) AS n_null,
    count(DISTINCT cell) AS n_distinct,
    CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (replace(text, ' ', '') = '') END AS n_blank,
    max(length(text))::INTEGER AS max_length, min(day) AS min_date, max(day) AS max_date,
    min(amount) AS min_amount, max(amount) AS max_amount
FROM typed
GROUP BY table_name, column_name, column_type
