-- uses: dated_views, dated_purchases
SELECT DISTINCT o.ord_no, o.pcid, o.prdid, o.dt AS order_dt, v.dt AS view_dt, (o.day - v.day)::INTEGER AS days_before
FROM dated_purchases o
JOIN dated_views v ON v.pcid = o.pcid AND v.itemid = o.prdid AND o.day - v.day BETWEEN 0 AND 14
