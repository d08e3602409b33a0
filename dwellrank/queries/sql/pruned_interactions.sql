-- uses: window_interactions, pruning_steps
SELECT i.*
FROM window_interactions i
JOIN pruning_steps s ON s.idle_steps = 2 AND s.userid = i.userid AND s.brand_cd IS NOT DISTINCT FROM i.brand_cd
