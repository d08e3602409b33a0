-- uses: observed_top_brands, product_brands, window_views, ordered_products
WITH picks AS (
    SELECT userid, brand_cd, prd_id, coalesce(n, 0) AS n_views
    FROM observed_top_brands
    JOIN product_brands USING (brand_cd)
    LEFT JOIN (SELECT itemid AS prd_id, count(*) AS n FROM window_views GROUP BY itemid) USING (prd_id)
    ANTI JOIN ordered_products USING (userid, prd_id)
    WHERE list_pos <= 3
    QUALIFY row_number() OVER (PARTITION BY userid, brand_cd ORDER BY coalesce(n, 0) DESC, prd_id) = 1
)
SELECT userid, list_pos, brand_cd, prd_id, n_views
FROM observed_top_brands
LEFT JOIN picks USING (userid, brand_cd)
WHERE list_pos <= 3
