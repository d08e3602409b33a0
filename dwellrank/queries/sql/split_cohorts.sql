-- uses: prepare_ratings, user_affinity
SELECT unnest(['all', if(has_affinity, 'affinity', 'no_affinity')]) AS cohort, userid, brand_cd, staytime_ratio
FROM prepare_ratings
JOIN user_affinity USING (userid)
