-- uses: all_interactions
WITH RECURSIVE steps AS (
    SELECT target, userid, brand_cd, count(*) AS n, sum(dwell) AS stay,
           least(5000, ceil(sum(count(*)) OVER (PARTITION BY target) / 1000)) AS brand_min, false AS settled
    FROM (SELECT DATE '2024-03-04' + i::INTEGER AS target FROM range(7) AS t(i))
    JOIN all_interactions ON target - day BETWEEN 0 AND 30
    GROUP BY target, userid, brand_cd
    UNION ALL
    SELECT target, userid, brand_cd, n, stay, brand_min, bool_and(stays) OVER (PARTITION BY target)
    FROM (
        SELECT *, sum(if(brand_cd IS NULL, 0, n)) OVER (PARTITION BY target, userid) >= 5
                  AND (brand_cd IS NULL OR sum(n) OVER (PARTITION BY target, brand_cd) >= brand_min) AS stays
        FROM steps
        WHERE NOT settled
    )
    QUALIFY stays
)
SELECT strftime(target, '%Y%m%d') AS target_dt, userid, brand_cd,
       stay / nullif(sum(stay) OVER (PARTITION BY target, userid), 0) AS staytime_ratio
FROM steps
WHERE settled
QUALIFY brand_cd IS NOT NULL AND staytime_ratio > 0
