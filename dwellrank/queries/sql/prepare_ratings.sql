-- uses: pruned_interactions
SELECT userid, brand_cd, sum(dwell) / nullif(sum(sum(dwell)) OVER (PARTITION BY userid), 0) AS staytime_ratio
FROM pruned_interactions
GROUP BY userid, brand_cd
QUALIFY brand_cd IS NOT NULL AND staytime_ratio > 0
