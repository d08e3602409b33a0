-- uses: window_views, member_devices, product_brands
WITH totals AS (
    SELECT userid, brand_cd, sum(dwell) AS full_stay, sum(least(dwell, 1800)) AS capped_stay
    FROM window_views
    JOIN member_devices ON userid = pcid
    JOIN product_brands ON prd_id = itemid
    WHERE brand_cd IS NOT NULL AND dwell > 0
    GROUP BY userid, brand_cd
)
SELECT userid, sum(abs(difference)) / 2 AS drift,
       first(brand_cd ORDER BY full_stay DESC, brand_cd) AS top_before,
       first(brand_cd ORDER BY capped_stay DESC, brand_cd) AS top_after,
       sum(full_stay - capped_stay) AS idle_stay
FROM (
    SELECT *, full_stay / sum(full_stay) OVER own - capped_stay / sum(capped_stay) OVER own AS difference
    FROM totals
    WINDOW own AS (PARTITION BY userid)
)
GROUP BY userid
HAVING idle_stay > 0
