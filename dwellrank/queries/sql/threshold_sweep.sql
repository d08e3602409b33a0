-- uses: window_interactions
-- What survives does not depend on the order of removal, so each step removes users and brands together.
WITH RECURSIVE settings AS (
    SELECT user_min, unnest([1, 50, 500, 5000]) AS brand_min FROM (VALUES (1), (5), (10)) AS t(user_min)
), steps AS (
    SELECT user_min, brand_min, userid, brand_cd, count(*) AS n, false AS settled
    FROM window_interactions, settings
    GROUP BY user_min, brand_min, userid, brand_cd
    UNION ALL
    SELECT user_min, brand_min, userid, brand_cd, n, bool_and(stays) OVER (PARTITION BY user_min, brand_min)
    FROM (
        SELECT *,
               sum(if(brand_cd IS NULL, 0, n)) OVER (PARTITION BY user_min, brand_min, userid) >= user_min
               AND (brand_cd IS NULL OR sum(n) OVER (PARTITION BY user_min, brand_min, brand_cd) >= brand_min) AS stays
        FROM steps
        WHERE NOT settled
    )
    QUALIFY stays
)
SELECT user_min, brand_min, coalesce(sum(n), 0)::BIGINT AS n_rows, count(DISTINCT userid) AS n_users,
       count(DISTINCT brand_cd) AS n_brands, count(brand_cd) AS n_pairs
FROM settings
LEFT JOIN (SELECT * FROM steps WHERE settled) USING (user_min, brand_min)
GROUP BY user_min, brand_min
