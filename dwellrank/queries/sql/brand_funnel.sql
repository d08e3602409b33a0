-- uses: window_interactions, dated_purchases, member_devices, product_brands
WITH viewers AS (
    SELECT userid, brand_cd, min(day) AS viewed FROM window_interactions GROUP BY userid, brand_cd
), buyers AS (
    SELECT userid, brand_cd, min(day) AS ordered
    FROM dated_purchases
    JOIN member_devices ON userid = pcid
    JOIN product_brands ON prd_id = prdid
    WHERE DATE '2024-03-10' - day BETWEEN 0 AND 30
    GROUP BY userid, brand_cd
)
SELECT brand_cd, count(viewed) AS n_viewers, count(ordered) AS n_buyers,
       count(*) FILTER (viewed <= ordered) AS n_converted,
       avg(ordered - viewed) FILTER (viewed <= ordered) AS mean_days_to_order,
       n_converted / nullif(n_viewers, 0) AS conversion_rate
FROM viewers
FULL JOIN buyers USING (userid, brand_cd)
WHERE brand_cd IS NOT NULL
GROUP BY brand_cd
