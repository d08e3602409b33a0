-- uses: all_interactions
SELECT dt, userid, brand_cd, staytime FROM all_interactions
