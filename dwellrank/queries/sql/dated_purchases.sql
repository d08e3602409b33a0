SELECT *, try_strptime(dt, '%Y%m%d')::DATE AS day
FROM purchases
WHERE regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL
