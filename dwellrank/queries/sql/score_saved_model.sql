-- uses: pair_estimates
SELECT userid, row_number() OVER (PARTITION BY userid ORDER BY score DESC, brand_cd)::INTEGER AS list_pos,
       brand_cd, score, staytime_ratio IS NOT NULL AS observed, hidden
FROM (SELECT *, round_even(coalesce(staytime_ratio, estimate) * 1000, 0) / 1000 AS score FROM pair_estimates)
QUALIFY list_pos <= 10
