-- The row counts of the raw tables.
FROM (VALUES
    ('raw_claims', (FROM raw_claims SELECT count(*))),
    ('raw_policies', (FROM raw_policies SELECT count(*))),
    ('raw_premium_payments', (FROM raw_premium_payments SELECT count(*)))
) AS counted (table_name, n)
ORDER BY ALL
