-- uses: dated_views
WITH lags AS (
    SELECT dt, dwell, lag_days,
           100 * count(*) OVER (PARTITION BY dt ORDER BY lag_days) >= 99 * count(*) OVER (PARTITION BY dt) AS complete
    FROM (SELECT *, (logged_at::DATE - day)::INTEGER AS lag_days FROM dated_views)
)
SELECT dt, count(*) AS n_views, count(*) FILTER (lag_days > 0) AS n_late, count(*) FILTER (lag_days < 0) AS n_early,
       max(lag_days) AS max_lag_days, sum(if(lag_days > 0, dwell, 0)) AS late_stay,
       min(lag_days) FILTER (complete) AS days_to_99
FROM lags
GROUP BY dt
