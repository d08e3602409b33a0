-- uses: prepare_ratings
WITH RECURSIVE links AS (
    SELECT 'u' AS side, userid AS id, 'b' AS other_side, brand_cd AS other_id, staytime_ratio AS r FROM prepare_ratings
    UNION ALL
    SELECT 'b', brand_cd, 'u', userid, staytime_ratio FROM prepare_ratings
), history AS (
    SELECT 0 AS epoch, side, id,
           [(('0x' || md5(concat_ws('|', '42', side, id, f::VARCHAR))[:8])::BIGINT::DOUBLE + 0.5) / 4294967296
            FOR f IN range(20)] AS features
    FROM (SELECT DISTINCT side, id FROM links)
    UNION ALL
    SELECT epoch + 1, side, id, list(weight ORDER BY factor)
    FROM (
        SELECT epoch, side, id, factor,
               coalesce(w * sum(v * r) / nullif(sum(v * e) + 0.06::DOUBLE * count(*) * w, 0), w) AS weight
        FROM (
            SELECT epoch, side, id, r, e, unnest(range(20)) AS factor, unnest(own) AS w, unnest(other) AS v
            FROM (
                SELECT a.epoch, l.side, l.id, l.r, a.features AS own, b.features AS other,
                       list_dot_product(a.features, b.features) AS e
                FROM history a
                LEFT JOIN links l ON l.side = a.side AND l.id = a.id
                LEFT JOIN history b ON b.side = l.other_side AND b.id = l.other_id
                WHERE a.epoch < 30
            )
        )
        GROUP BY epoch, side, id, factor, w
    )
    GROUP BY epoch, side, id
)
SELECT * FROM history
