-- uses: all_interactions
SELECT dt, brand_cd, count(*) FILTER (on_time) AS n_events, count(DISTINCT userid) FILTER (on_time) AS n_users,
       sum(if(on_time, dwell, 0)) AS stay, count(*) FILTER (NOT on_time) AS n_too_late
FROM (SELECT *, logged_at::DATE - day <= 2 AS on_time FROM all_interactions WHERE brand_cd IS NOT NULL)
GROUP BY dt, brand_cd
