-- uses: pair_estimates
WITH ranked AS (
    SELECT userid, brand_cd, rounded, row_number() OVER (PARTITION BY userid ORDER BY rounded DESC, brand_cd) AS place
    FROM (SELECT *, round_even(coalesce(staytime_ratio, estimate) * 1000, 0) / 1000 AS rounded FROM pair_estimates)
    WHERE NOT hidden
)
SELECT userid, string_agg(brand_cd, ',' ORDER BY place) AS brand,
       string_agg(rounded::VARCHAR, ',' ORDER BY place) AS score, '' AS prdid, count(*)::INTEGER AS n_listed
FROM ranked
WHERE place <= 10
GROUP BY userid
