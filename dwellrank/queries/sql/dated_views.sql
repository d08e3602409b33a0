SELECT *, try_strptime(dt, '%Y%m%d')::DATE AS day, if(isfinite(staytime), staytime, 0) AS dwell
FROM item_views
WHERE regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL
