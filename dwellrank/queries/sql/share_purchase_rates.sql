-- uses: dwell_shares, bought_brands
WITH pairs AS (
    SELECT if(staytime_ratio > 0, least(ceil(staytime_ratio * 10), 10), 0)::INTEGER AS band,
           b.userid IS NOT NULL AS converted
    FROM dwell_shares s
    LEFT JOIN bought_brands b ON b.userid = s.userid AND b.brand_cd = s.brand_cd
)
SELECT band, count(converted) AS n_pairs, count(*) FILTER (converted) AS n_converted,
       n_converted / nullif(n_pairs, 0) AS rate
FROM (SELECT i::INTEGER AS band FROM range(11) AS t(i))
LEFT JOIN pairs USING (band)
GROUP BY band
