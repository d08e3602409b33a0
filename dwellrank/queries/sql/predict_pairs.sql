-- uses: all_interactions, prepare_ratings, pair_estimates
SELECT userid, brand_cd,
       CASE WHEN userid NOT IN (SELECT userid FROM prepare_ratings) THEN 'unknown_user'
            WHEN brand_cd NOT IN (SELECT brand_cd FROM prepare_ratings) THEN 'unknown_brand'
            WHEN staytime_ratio IS NOT NULL THEN 'rated'
            ELSE 'new' END AS status,
       estimate
FROM (
    SELECT DISTINCT userid, brand_cd
    FROM all_interactions
    WHERE brand_cd IS NOT NULL AND day - DATE '2024-03-10' BETWEEN 1 AND 7
)
LEFT JOIN pair_estimates USING (userid, brand_cd)
