-- uses: features_by_epoch
SELECT side, id, unnest(range(20))::INTEGER AS factor, unnest(features) AS weight
FROM features_by_epoch
WHERE epoch = 30
