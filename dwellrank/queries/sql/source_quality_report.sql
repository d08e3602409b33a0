-- uses: dated_views, dated_purchases
WITH distinct_rows AS (
    SELECT 'item_views' AS table_name, count(*) AS copies,
           dt IS NULL OR pcid IS NULL OR itemid IS NULL OR staytime IS NULL OR logged_at IS NULL AS has_null
    FROM item_views GROUP BY dt, pcid, itemid, staytime, logged_at
    UNION ALL
    SELECT 'device_map', count(*), pcid IS NULL OR userid IS NULL FROM device_map GROUP BY pcid, userid
    UNION ALL
    SELECT 'member_grades', count(*), cust_no IS NULL OR ec_cust_grd_cd IS NULL
    FROM member_grades GROUP BY cust_no, ec_cust_grd_cd
    UNION ALL
    SELECT 'products', count(*), prd_id IS NULL OR brd_id IS NULL OR deal_flag IS NULL OR prd_nm IS NULL
    FROM products GROUP BY prd_id, brd_id, deal_flag, prd_nm
    UNION ALL
    SELECT 'item_categories', count(*), brd_id IS NULL OR cate1 IS NULL FROM item_categories GROUP BY brd_id, cate1
    UNION ALL
    SELECT 'purchases', count(*), ord_no IS NULL OR dt IS NULL OR pcid IS NULL OR prdid IS NULL OR logged_at IS NULL
    FROM purchases GROUP BY ord_no, dt, pcid, prdid, logged_at
), table_names(table_name) AS (
    VALUES ('item_views'), ('device_map'), ('member_grades'), ('products'), ('item_categories'), ('purchases')
)
SELECT table_name, unnest(['total_rows', 'repeated_rows', 'rows_with_null']) AS finding,
       coalesce(unnest([sum(copies), sum(copies - 1), sum(copies) FILTER (has_null)]), 0)::BIGINT AS n
FROM table_names
LEFT JOIN distinct_rows USING (table_name)
GROUP BY table_name
UNION ALL
SELECT 'item_views', 'bad_date', count(*) - (SELECT count(*) FROM dated_views) FROM item_views
UNION ALL
SELECT 'purchases', 'bad_date', count(*) - (SELECT count(*) FROM dated_purchases) FROM purchases
UNION ALL
SELECT 'item_views', 'unknown_item', count(itemid) FROM item_views ANTI JOIN products ON prd_id = itemid
UNION ALL
SELECT 'purchases', 'unknown_item', count(prdid) FROM purchases ANTI JOIN products ON prd_id = prdid
UNION ALL
SELECT 'item_views', 'bad_dwell', count(*) FROM item_views WHERE staytime < 0 OR NOT isfinite(staytime)
UNION ALL
SELECT 'device_map', 'unknown_customer', count(userid) FROM device_map ANTI JOIN member_grades ON cust_no = userid
UNION ALL
SELECT 'device_map', 'conflicting_keys', count(pcid)
FROM (SELECT pcid FROM device_map GROUP BY pcid HAVING count(DISTINCT userid) > 1)
UNION ALL
SELECT 'member_grades', 'conflicting_keys', count(cust_no)
FROM (SELECT cust_no FROM member_grades GROUP BY cust_no HAVING count(DISTINCT ec_cust_grd_cd) > 1)
UNION ALL
SELECT 'products', 'conflicting_keys', count(prd_id)
FROM (SELECT prd_id FROM products GROUP BY prd_id HAVING count(DISTINCT brd_id) > 1)
