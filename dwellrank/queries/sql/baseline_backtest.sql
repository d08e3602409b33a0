-- uses: dwell_shares, observed_top_brands, bought_brands
WITH popular AS (
    SELECT brand_cd
    FROM dwell_shares
    WHERE staytime_ratio > 0
    GROUP BY brand_cd
    ORDER BY count(*) DESC, brand_cd
    LIMIT 10
), per_user AS (
    SELECT unnest(['observed', 'popular']) AS baseline, count(*) AS n_bought,
           unnest([count(o.brand_cd), count(p.brand_cd)]) AS hits
    FROM bought_brands b
    LEFT JOIN observed_top_brands o ON o.userid = b.userid AND o.brand_cd = b.brand_cd
    LEFT JOIN popular p ON p.brand_cd = b.brand_cd
    WHERE b.userid IN (SELECT userid FROM observed_top_brands)
    GROUP BY b.userid
)
SELECT baseline, count(hits) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       avg((hits > 0)::INTEGER) AS hit_rate, avg(hits / n_bought) AS recall
FROM (VALUES ('observed'), ('popular')) AS baselines(baseline)
LEFT JOIN per_user USING (baseline)
GROUP BY baseline
