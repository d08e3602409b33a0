-- uses: prepare_ratings, score_saved_model
WITH entries AS (
    SELECT *, list_pos = min(list_pos) FILTER (NOT hidden) OVER (PARTITION BY userid) AS is_first FROM score_saved_model
)
SELECT brand_cd, n_ratings, count(userid) AS n_top, count(*) FILTER (NOT observed) AS n_estimated,
       count(*) FILTER (hidden) AS n_hidden, count(*) FILTER (is_first) AS n_first
FROM (SELECT brand_cd, count(*) AS n_ratings FROM prepare_ratings GROUP BY brand_cd)
LEFT JOIN entries USING (brand_cd)
GROUP BY brand_cd, n_ratings
