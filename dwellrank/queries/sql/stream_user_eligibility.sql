-- uses: all_interactions, restricted_brands
SELECT userid, count(*) AS n_events, list(logged_at ORDER BY logged_at)[5] AS eligible_at,
       min(logged_at) FILTER (dwell > 0 AND brand_cd IN (SELECT brand_cd FROM restricted_brands)) AS affinity_at
FROM all_interactions
WHERE brand_cd IS NOT NULL
GROUP BY userid
