-- uses: window_interactions, restricted_brands
WITH pairs AS (
    SELECT userid, brand_cd, count(*) AS n, count(DISTINCT dt) AS n_days, sum(dwell) AS pair_stay,
           row_number() OVER (PARTITION BY userid ORDER BY sum(dwell) DESC, brand_cd) AS place
    FROM window_interactions
    WHERE brand_cd IS NOT NULL
    GROUP BY userid, brand_cd
)
SELECT brand_cd, sum(n)::BIGINT AS n_events, count(*) AS n_users, count(*) FILTER (n_days > 1) AS n_returning,
       sum(pair_stay) AS stay, count(*) FILTER (place = 1 AND pair_stay > 0) AS n_favorite,
       brand_cd IN (SELECT brand_cd FROM restricted_brands) AS restricted
FROM pairs
GROUP BY brand_cd
