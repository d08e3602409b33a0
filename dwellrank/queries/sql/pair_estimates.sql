-- uses: prepare_ratings, features_by_epoch, user_affinity, restricted_brands
-- Every rated user with every rated brand, by brute force.
SELECT userid, brand_cd, estimate, staytime_ratio,
       brand_cd IN (SELECT brand_cd FROM restricted_brands) AND NOT has_affinity AS hidden
FROM (
    SELECT p.id AS userid, q.id AS brand_cd, least(list_dot_product(p.features, q.features), 1) AS estimate
    FROM features_by_epoch p
    JOIN features_by_epoch q USING (epoch)
    WHERE epoch = 30 AND p.side = 'u' AND q.side = 'b'
)
JOIN user_affinity USING (userid)
LEFT JOIN prepare_ratings USING (userid, brand_cd)
