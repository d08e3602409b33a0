-- uses: score_saved_model
SELECT userid,
       coalesce(string_agg(brand_cd, ',' ORDER BY list_pos) FILTER (NOT hidden), '') AS brand,
       coalesce(string_agg(score::VARCHAR, ',' ORDER BY list_pos) FILTER (NOT hidden), '') AS score,
       '' AS prdid
FROM score_saved_model
GROUP BY userid
