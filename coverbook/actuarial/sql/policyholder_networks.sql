-- Networks of holders, by passing smaller holder ids along shared policies until nothing new arrives.
WITH RECURSIVE links AS (
    SELECT DISTINCT policy_id, policyholder_id FROM raw_policies
    WHERE policy_id IS NOT NULL AND policyholder_id IS NOT NULL
), reached (policyholder_id, origin) AS (
    SELECT policyholder_id, policyholder_id FROM links
    UNION
    SELECT other.policyholder_id, origin
    FROM reached JOIN links USING (policyholder_id) JOIN links AS other USING (policy_id)
    WHERE origin < other.policyholder_id
), members AS (
    SELECT policyholder_id, min(origin) AS network_id FROM reached GROUP BY policyholder_id
), sizes AS (
    SELECT network_id, count(DISTINCT policyholder_id) AS n_holders, count(DISTINCT policy_id) AS n_policies
    FROM members JOIN links USING (policyholder_id) GROUP BY network_id
)
SELECT * FROM members JOIN sizes USING (network_id)
