-- The codes are the top-level categories of toddler goods.
SELECT DISTINCT brd_id AS brand_cd
FROM item_categories
WHERE brd_id IS NOT NULL
  AND cate1 IN ('1378777', '1378778', '1378783', '1378789', '1378790', '1378802', '1403692')
