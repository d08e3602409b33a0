-- uses: window_views, member_devices, product_brands, dwell_shares
WITH totals AS (
    SELECT pcid AS userid, brand_cd, count(*) AS n_events, sum(dwell) AS stay,
           sum(sum(dwell)) OVER (PARTITION BY pcid) AS tot_stay
    FROM (SELECT DISTINCT * FROM window_views)
    JOIN product_brands ON prd_id = itemid
    WHERE pcid IN (SELECT userid FROM member_devices)
    GROUP BY pcid, brand_cd
)
SELECT userid, brand_cd, t.n_events, s.n_events AS n_raw_events, t.stay,
       if(t.stay = 0, 0, t.stay / nullif(t.tot_stay, 0)) AS staytime_ratio
FROM totals t
JOIN dwell_shares s USING (userid, brand_cd)
