-- uses: window_views, member_devices, product_brands, device_households
SELECT household, brand_cd, count(DISTINCT pcid) AS n_devices, sum(dwell) AS stay,
       if(stay = 0, 0, stay / nullif(sum(sum(dwell)) OVER (PARTITION BY household), 0)) AS staytime_ratio
FROM window_views
JOIN device_households USING (pcid)
JOIN product_brands ON prd_id = itemid
WHERE pcid IN (SELECT userid FROM member_devices)
GROUP BY household, brand_cd
QUALIFY brand_cd IS NOT NULL
