SELECT DISTINCT dt, pcid, itemid, staytime, logged_at FROM item_views
