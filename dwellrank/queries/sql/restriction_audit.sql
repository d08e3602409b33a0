-- uses: prepare_ratings, restricted_brands
-- The codes are the top-level categories of toddler goods.
WITH raters AS (
    SELECT brand_cd, count(*) OVER (PARTITION BY userid) = 1 AS is_sole
    FROM prepare_ratings
    JOIN restricted_brands USING (brand_cd)
)
SELECT r.brand_cd, count(cate1) AS n_listings,
       count(*) FILTER (cate1 IN ('1378777', '1378778', '1378783', '1378789', '1378790', '1378802', '1403692'))
           AS n_restricted_listings,
       (SELECT count(*) FROM raters WHERE raters.brand_cd = r.brand_cd) AS n_ratings,
       (SELECT count(*) FROM raters WHERE raters.brand_cd = r.brand_cd AND is_sole) AS n_sole_affinity
FROM restricted_brands r
JOIN item_categories ON brd_id = r.brand_cd
GROUP BY r.brand_cd
