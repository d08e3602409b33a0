-- uses: window_interactions
SELECT dt, userid, brand_cd, staytime FROM window_interactions
