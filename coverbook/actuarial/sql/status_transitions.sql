-- Versions whose status differs from that of the version before, by year of load.
SELECT year(utc_day(valid_from))::INTEGER AS load_year, old_status, status AS new_status,
    count(*) AS n_changes, total(face_amount) AS face_amount
FROM (SELECT *, lag(status) OVER (PARTITION BY policy_id ORDER BY version) AS old_status FROM policy_history)
WHERE version > 1 AND status IS DISTINCT FROM old_status
GROUP BY load_year, old_status, status
