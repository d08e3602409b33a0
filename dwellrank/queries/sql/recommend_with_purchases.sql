-- uses: recommend_brands, recent_purchases
SELECT userid, brand, score, coalesce(o.prdid, '') AS prdid
FROM recommend_brands
LEFT JOIN recent_purchases o USING (userid)
