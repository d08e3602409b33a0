-- uses: prepare_ratings, features_by_epoch
SELECT epoch, sum(pow(r - e, 2) + 0.06 * squares) AS loss, sqrt(avg(pow(r - e, 2))) AS rmse, avg(e) AS mean_fit
FROM (
    SELECT p.epoch, staytime_ratio AS r, list_dot_product(p.features, q.features) AS e,
           list_dot_product(p.features, p.features) + list_dot_product(q.features, q.features) AS squares
    FROM prepare_ratings
    LEFT JOIN features_by_epoch p ON p.side = 'u' AND p.id = userid
    LEFT JOIN features_by_epoch q ON q.side = 'b' AND q.id = brand_cd AND q.epoch = p.epoch
)
GROUP BY epoch
