-- uses: dwell_shares, membership_matches
WITH graded AS (
    SELECT DISTINCT grade, userid, brand_cd FROM dwell_shares JOIN membership_matches ON pcid = userid
), counts AS (
    SELECT grade, brand_cd, count(*) AS n_users FROM graded GROUP BY grade, brand_cd
)
SELECT grade, row_number() OVER (PARTITION BY grade ORDER BY n_users DESC, brand_cd)::INTEGER AS list_pos, brand_cd,
       n_users, n_users / grade_users AS reach,
       reach / (brand_users / (SELECT count(DISTINCT userid) FROM dwell_shares)) AS lift
FROM counts
JOIN (SELECT grade, count(DISTINCT userid) AS grade_users FROM graded GROUP BY grade) USING (grade)
JOIN (SELECT brand_cd, count(*) AS brand_users FROM dwell_shares GROUP BY brand_cd) USING (brand_cd)
QUALIFY list_pos <= 10
