-- uses: product_brands
WITH seen AS (
    SELECT DISTINCT pcid, dt, itemid AS prd_id FROM item_views
    WHERE pcid IS NOT NULL AND regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL
), leaders AS (
    SELECT pcid, dt, brand_cd FROM seen JOIN product_brands USING (prd_id) WHERE brand_cd IS NOT NULL
    GROUP BY pcid, dt, brand_cd
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY pcid, dt)
), votes AS (
    SELECT prd_id, brand_cd, count(*) AS n,
           row_number() OVER (PARTITION BY prd_id ORDER BY count(*) DESC, brand_cd) AS place
    FROM seen JOIN leaders USING (pcid, dt) GROUP BY prd_id, brand_cd
)
SELECT item.prd_id, (SELECT count(*) FROM seen WHERE seen.prd_id = item.prd_id) AS n_device_days,
       winner.brand_cd, coalesce(winner.n, 0) AS n_votes, coalesce(runner_up.n, 0) AS runner_up_votes
FROM product_brands item
LEFT JOIN votes winner ON winner.prd_id = item.prd_id AND winner.place = 1
LEFT JOIN votes runner_up ON runner_up.prd_id = item.prd_id AND runner_up.place = 2
WHERE item.brand_cd IS NULL AND item.n_brands = 1
