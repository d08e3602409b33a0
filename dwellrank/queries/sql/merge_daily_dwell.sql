-- uses: all_interactions
SELECT dt, userid, brand_cd, count(*) AS n_events, sum(dwell) AS stay
FROM all_interactions
GROUP BY dt, userid, brand_cd
