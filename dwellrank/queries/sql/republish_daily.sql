-- uses: recommend_brands
SELECT * FROM recommend_brands
