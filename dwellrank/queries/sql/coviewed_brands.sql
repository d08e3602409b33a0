-- uses: dwell_shares
WITH audiences AS (
    SELECT userid, brand_cd, count(*) OVER (PARTITION BY brand_cd) AS n_users FROM dwell_shares WHERE staytime_ratio > 0
), pairs AS (
    SELECT a.brand_cd, b.brand_cd AS other_cd, count(*) AS n_common,
           count(*) / (a.n_users + b.n_users - count(*)) AS jaccard
    FROM audiences a
    JOIN audiences b ON a.userid = b.userid AND a.brand_cd <> b.brand_cd
    GROUP BY a.brand_cd, b.brand_cd, a.n_users, b.n_users
    HAVING count(*) >= 2
)
SELECT brand_cd, row_number() OVER (PARTITION BY brand_cd ORDER BY jaccard DESC, other_cd)::INTEGER AS list_pos,
       other_cd, n_common, jaccard
FROM pairs
QUALIFY list_pos <= 10
