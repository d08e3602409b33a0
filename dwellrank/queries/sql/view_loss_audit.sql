-- uses: window_views, member_devices, product_brands, window_interactions
WITH outcomes AS (
    SELECT staytime,
           CASE WHEN NOT EXISTS (SELECT 1 FROM window_views w WHERE w.dt = v.dt) THEN 'outside_window'
                WHEN pcid IS NULL THEN 'no_device'
                WHEN NOT EXISTS (SELECT 1 FROM device_map d WHERE d.pcid = v.pcid) THEN 'unmapped_device'
                WHEN NOT EXISTS (SELECT 1 FROM member_devices m WHERE m.userid = v.pcid) THEN 'not_graded'
                WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.prd_id = v.itemid) THEN 'unknown_item'
                WHEN NOT EXISTS (SELECT 1 FROM product_brands p WHERE p.prd_id = v.itemid) THEN 'deal_item'
                ELSE 'kept' END AS outcome
    FROM item_views v
)
SELECT k.outcome, count(o.outcome) AS n_views, sum(if(isfinite(staytime), staytime, 0)) AS stay,
       if(k.outcome = 'kept', (SELECT count(*) FROM window_interactions), 0) AS n_interactions
FROM (VALUES ('outside_window'), ('no_device'), ('unmapped_device'), ('not_graded'), ('unknown_item'), ('deal_item'),
             ('kept')) AS k(outcome)
LEFT JOIN outcomes o ON o.outcome = k.outcome
GROUP BY k.outcome
