-- uses: score_saved_model, prepare_ratings, features_by_epoch
WITH brands AS (
    SELECT id, features FROM features_by_epoch WHERE epoch = 30 AND side = 'b'
), supports AS (
    SELECT s.*, r.brand_cd AS own_brand, staytime_ratio * list_dot_product(listed.features, own.features) AS support
    FROM score_saved_model s
    JOIN prepare_ratings r ON r.userid = s.userid
    JOIN brands listed ON listed.id = s.brand_cd
    JOIN brands own ON own.id = r.brand_cd
    WHERE NOT observed AND NOT hidden
)
SELECT userid, list_pos, brand_cd, score, first(own_brand ORDER BY support DESC, own_brand) AS because_of,
       max(support) / nullif(sum(support), 0) AS support_share
FROM supports
GROUP BY userid, list_pos, brand_cd, score
