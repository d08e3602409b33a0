-- uses: dated_views
SELECT dt, if(dt IN (SELECT dt FROM dated_views), 'stored', 'quarantined') AS outcome, count(*) AS n_rows,
       count(DISTINCT pcid) AS n_devices, sum(if(isfinite(staytime), staytime, 0)) AS stay
FROM item_views
GROUP BY dt
