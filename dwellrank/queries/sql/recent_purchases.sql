-- uses: ordered_products
SELECT userid, string_agg(prd_id::VARCHAR, ',' ORDER BY prd_id) AS prdid, count(*) AS n_products
FROM ordered_products
GROUP BY userid
