-- uses: dated_purchases
SELECT DISTINCT pcid AS userid, prdid AS prd_id
FROM dated_purchases
WHERE pcid IS NOT NULL AND prdid IS NOT NULL AND DATE '2024-03-10' - day BETWEEN 0 AND 14
