-- uses: all_interactions
SELECT dt, age_days,
       (SELECT count(*) FROM item_views v WHERE v.dt = c.dt) AS n_views,
       (SELECT count(DISTINCT pcid) FROM item_views v WHERE v.dt = c.dt) AS n_devices,
       (SELECT count(*) FROM all_interactions i WHERE i.dt = c.dt) AS n_interactions
FROM (SELECT strftime(DATE '2024-03-10' - i::INTEGER, '%Y%m%d') AS dt, i::INTEGER AS age_days FROM range(61) AS t(i)) c
