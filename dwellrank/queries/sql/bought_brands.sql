-- uses: dated_purchases, product_brands
SELECT DISTINCT pcid AS userid, brand_cd
FROM dated_purchases
JOIN product_brands ON prd_id = prdid
WHERE pcid IS NOT NULL AND brand_cd IS NOT NULL AND day - DATE '2024-03-10' BETWEEN 1 AND 7
