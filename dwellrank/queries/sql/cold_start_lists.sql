-- uses: member_devices, prepare_ratings, dwell_shares, restricted_brands
WITH unrated AS (
    SELECT userid FROM member_devices ANTI JOIN prepare_ratings USING (userid)
), listed AS (
    SELECT userid, brand_cd, staytime_ratio,
           row_number() OVER (
               PARTITION BY userid
               ORDER BY staytime_ratio DESC NULLS LAST, if(staytime_ratio IS NULL, n_ratings, 0) DESC, brand_cd
           ) AS place
    FROM (SELECT * FROM unrated, (SELECT brand_cd, count(*) AS n_ratings FROM prepare_ratings GROUP BY brand_cd))
    LEFT JOIN (SELECT * FROM dwell_shares WHERE staytime_ratio > 0) USING (userid, brand_cd)
    WHERE staytime_ratio IS NOT NULL OR brand_cd NOT IN (SELECT brand_cd FROM restricted_brands)
    QUALIFY place <= 10
)
SELECT userid, coalesce(string_agg(brand_cd, ',' ORDER BY place), '') AS brand, count(staytime_ratio)::INTEGER AS n_own
FROM unrated
LEFT JOIN listed USING (userid)
GROUP BY userid
