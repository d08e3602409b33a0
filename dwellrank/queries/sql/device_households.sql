WITH RECURSIVE links AS (
    SELECT DISTINCT pcid, userid FROM device_map WHERE pcid IS NOT NULL AND userid IS NOT NULL
), reached AS (
    SELECT pcid, pcid AS origin FROM links
    UNION
    SELECT b.pcid, r.origin
    FROM reached r
    JOIN links a ON a.pcid = r.pcid
    JOIN links b ON b.userid = a.userid AND r.origin < b.pcid
), households AS (
    SELECT pcid, min(origin) AS household FROM reached GROUP BY pcid
)
SELECT pcid, household, n_devices, n_customers
FROM households
JOIN (
    SELECT household, count(DISTINCT pcid) AS n_devices, count(DISTINCT userid) AS n_customers
    FROM households
    JOIN links USING (pcid)
    GROUP BY household
) USING (household)
