-- uses: dwell_shares, restricted_brands
WITH liked AS (
    SELECT userid, brand_cd, brand_cd IN (SELECT brand_cd FROM restricted_brands) AS restricted
    FROM dwell_shares WHERE staytime_ratio > 0
), leaning AS (
    SELECT own.userid, own.brand_cd, own.restricted, avg(other.restricted::INTEGER) AS row_lean
    FROM liked own JOIN liked other ON other.userid = own.userid AND other.brand_cd <> own.brand_cd
    GROUP BY ALL
), midpoint AS (
    SELECT (avg(row_lean) FILTER (restricted) + avg(row_lean) FILTER (NOT restricted)) / 2 AS bar FROM leaning
)
SELECT brand_cd, restricted,
       EXISTS (SELECT 1 FROM item_categories WHERE brd_id = brand_cd AND cate1 IS NOT NULL) AS categorized,
       count(*) AS n_users, avg(row_lean) AS lean,
       coalesce(NOT restricted AND count(*) >= 20 AND avg(row_lean) > bar + 1e-9, false) AS suspect
FROM leaning, midpoint
GROUP BY brand_cd, restricted, bar
