-- uses: window_interactions
WITH main_categories AS (
    SELECT brd_id AS brand_cd, cate1
    FROM item_categories
    WHERE cate1 IS NOT NULL
    GROUP BY brd_id, cate1
    QUALIFY row_number() OVER (PARTITION BY brd_id ORDER BY count(*) DESC, cate1) = 1
)
SELECT userid, cate1, count(DISTINCT brand_cd) AS n_brands, sum(dwell) AS stay,
       if(stay = 0, 0, stay / nullif(sum(sum(dwell)) OVER (PARTITION BY userid), 0)) AS staytime_ratio
FROM window_interactions
LEFT JOIN main_categories USING (brand_cd)
GROUP BY userid, cate1
