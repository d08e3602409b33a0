-- uses: prepare_ratings, restricted_brands
SELECT userid, count(*) AS n_ratings, bool_or(brand_cd IN (SELECT brand_cd FROM restricted_brands)) AS has_affinity
FROM prepare_ratings
GROUP BY userid
