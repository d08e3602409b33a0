-- uses: pruned_interactions
SELECT dt, userid, brand_cd, staytime FROM pruned_interactions
