-- uses: window_interactions
-- The user-brand counts left after each step. Odd steps remove users and even ones brands.
-- The recursion ends after two steps in a row that remove nothing.
WITH RECURSIVE steps AS (
    SELECT 0 AS step, userid, brand_cd, count(*) AS n, least(5000, ceil(sum(count(*)) OVER () / 1000)) AS brand_min,
           0 AS idle_steps
    FROM window_interactions
    GROUP BY userid, brand_cd
    UNION ALL
    SELECT step + 1, userid, brand_cd, n, brand_min, if(bool_and(stays) OVER (), idle_steps + 1, 0)
    FROM (
        SELECT *, CASE WHEN step % 2 = 0 THEN sum(if(brand_cd IS NULL, 0, n)) OVER (PARTITION BY userid) >= 5
                       ELSE brand_cd IS NULL OR sum(n) OVER (PARTITION BY brand_cd) >= brand_min END AS stays
        FROM steps
        WHERE idle_steps < 2
    )
    QUALIFY stays
)
SELECT * FROM steps
