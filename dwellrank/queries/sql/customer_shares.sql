-- uses: window_views, membership_matches, product_brands
SELECT cust_no, brand_cd, count(DISTINCT pcid) AS n_devices, sum(dwell) AS stay,
       if(stay = 0, 0, stay / nullif(sum(sum(dwell)) OVER (PARTITION BY cust_no), 0)) AS staytime_ratio
FROM window_views
JOIN (SELECT DISTINCT pcid, cust_no FROM membership_matches) USING (pcid)
JOIN product_brands ON prd_id = itemid
GROUP BY cust_no, brand_cd
QUALIFY brand_cd IS NOT NULL
