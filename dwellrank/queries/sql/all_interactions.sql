-- uses: dated_views, membership_matches, product_brands
SELECT v.dt, v.day, v.pcid AS userid, p.brand_cd, v.staytime, v.dwell, v.logged_at
FROM dated_views v
JOIN membership_matches m ON m.pcid = v.pcid
JOIN product_brands p ON p.prd_id = v.itemid
