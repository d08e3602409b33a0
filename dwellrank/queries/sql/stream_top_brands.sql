-- uses: stream_dwell_shares
WITH ranked AS (
    SELECT userid, brand_cd, rounded, row_number() OVER (PARTITION BY userid ORDER BY rounded DESC, brand_cd) AS place
    FROM (SELECT *, round_even(staytime_ratio * 1000, 0) / 1000 AS rounded FROM stream_dwell_shares)
    WHERE staytime_ratio > 0
)
SELECT userid, string_agg(brand_cd, ',' ORDER BY place) AS brand,
       string_agg(rounded::VARCHAR, ',' ORDER BY place) AS score
FROM ranked
WHERE place <= 10
GROUP BY userid
