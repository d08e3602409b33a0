SELECT prd_id, brd_id AS brand_cd, count(*) OVER (PARTITION BY prd_id) AS n_brands
FROM (SELECT DISTINCT prd_id, brd_id FROM products WHERE deal_flag = 'N' AND prd_id IS NOT NULL)
