-- uses: window_interactions
SELECT userid, brand_cd, count(*) AS n_events, sum(dwell) AS stay,
       sum(sum(dwell)) OVER (PARTITION BY userid) AS tot_stay,
       if(stay = 0, 0, stay / nullif(tot_stay, 0)) AS staytime_ratio
FROM window_interactions
GROUP BY userid, brand_cd
QUALIFY brand_cd IS NOT NULL
