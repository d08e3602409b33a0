-- uses: dwell_shares
WITH audiences AS (
    SELECT userid, brand_cd, count(*) OVER (PARTITION BY brand_cd) AS n_users FROM dwell_shares QUALIFY n_users >= 20
)
SELECT a.brand_cd AS brand_a, b.brand_cd AS brand_b, a.n_users AS users_a, b.n_users AS users_b,
       count(*) / (a.n_users + b.n_users - count(*)) AS jaccard
FROM audiences a
JOIN audiences b ON a.userid = b.userid AND a.brand_cd < b.brand_cd
GROUP BY a.brand_cd, b.brand_cd, a.n_users, b.n_users
HAVING jaccard >= 0.1
