-- uses: score_saved_model, prepare_ratings
WITH entries AS (
    SELECT source, brand_cd,
           count(*) OVER (PARTITION BY source, brand_cd) / count(*) OVER (PARTITION BY source) AS exposure
    FROM (SELECT *, unnest(['all', if(observed, 'observed', 'estimated')]) AS source FROM score_saved_model)
    WHERE NOT hidden
), rated AS (
    SELECT brand_cd, count(*) / sum(count(*)) OVER () AS popularity FROM prepare_ratings GROUP BY brand_cd
)
SELECT source, count(*) AS n_entries, count(DISTINCT brand_cd) AS n_brands, exp(-avg(ln(exposure))) AS effective_brands,
       -avg(log2(popularity)) AS novelty, count(DISTINCT brand_cd) / (SELECT count(*) FROM rated) AS coverage
FROM entries
JOIN rated USING (brand_cd)
GROUP BY source
