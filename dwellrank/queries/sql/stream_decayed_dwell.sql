-- uses: all_interactions
SELECT userid, brand_cd, max(dt) AS last_dt, sum(dwell * pow(0.96, age + 1)) AS decayed_stay, count(*) AS n_events
FROM (
    SELECT *, max(day) OVER (PARTITION BY userid, brand_cd) - day AS age
    FROM all_interactions
    WHERE brand_cd IS NOT NULL AND dwell > 0
)
GROUP BY userid, brand_cd
