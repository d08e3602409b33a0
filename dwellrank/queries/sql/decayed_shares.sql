-- uses: window_interactions
SELECT userid, brand_cd, sum(weighted) AS stay, sum(sum(weighted)) OVER (PARTITION BY userid) AS tot_stay,
       if(stay = 0, 0, stay / nullif(tot_stay, 0)) AS staytime_ratio, min(age)::INTEGER AS min_age_days
FROM (SELECT *, round_even(dwell * pow(0.96, age + 1), 0) AS weighted FROM window_interactions)
GROUP BY userid, brand_cd
QUALIFY brand_cd IS NOT NULL
