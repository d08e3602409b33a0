-- uses: window_interactions, pruned_interactions, prepare_ratings
WITH staged AS (
    SELECT 'extracted' AS stage, userid, brand_cd FROM window_interactions
    UNION ALL SELECT 'pruned', userid, brand_cd FROM pruned_interactions
    UNION ALL SELECT 'rated', userid, brand_cd FROM prepare_ratings
)
SELECT stage, count(DISTINCT userid) AS n_users,
       count(DISTINCT brand_cd) + least(count(userid) FILTER (brand_cd IS NULL), 1) AS n_brands,
       count(userid) AS n_rows, 100 * n_rows / nullif(n_users * n_brands, 0) AS density_pct
FROM (VALUES ('extracted'), ('pruned'), ('rated')) AS stages(stage)
LEFT JOIN staged USING (stage)
GROUP BY stage
