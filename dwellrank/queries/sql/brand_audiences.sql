-- uses: pair_estimates
SELECT brand_cd, row_number() OVER (PARTITION BY brand_cd ORDER BY score DESC, userid)::INTEGER AS list_pos,
       userid, score
FROM (SELECT *, round_even(estimate * 1000, 0) / 1000 AS score FROM pair_estimates)
WHERE staytime_ratio IS NULL AND NOT hidden
QUALIFY list_pos <= 100
