-- uses: window_interactions
WITH shares AS (
    SELECT userid, brand_cd, earlier, later,
           earlier / nullif(sum(earlier) OVER (PARTITION BY userid), 0)
               - later / nullif(sum(later) OVER (PARTITION BY userid), 0) AS difference
    FROM (
        SELECT userid, brand_cd, sum(if(age >= 14, dwell, 0)) AS earlier, sum(if(age < 14, dwell, 0)) AS later
        FROM window_interactions
        WHERE brand_cd IS NOT NULL AND dwell > 0 AND age < 28
        GROUP BY userid, brand_cd
    )
)
SELECT userid, sum(abs(difference)) / 2 AS drift,
       first(brand_cd ORDER BY earlier DESC, brand_cd) AS top_before,
       first(brand_cd ORDER BY later DESC, brand_cd) AS top_after,
       count(*) FILTER (earlier > 0 AND later > 0) AS n_common
FROM shares
WHERE difference IS NOT NULL
GROUP BY userid
