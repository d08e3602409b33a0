-- uses: dwell_shares
SELECT userid, row_number() OVER (PARTITION BY userid ORDER BY score DESC, brand_cd)::INTEGER AS list_pos,
       brand_cd, score
FROM (SELECT *, round_even(staytime_ratio * 1000, 0) / 1000 AS score FROM dwell_shares WHERE staytime_ratio > 0)
QUALIFY list_pos <= 10
