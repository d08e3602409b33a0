-- uses: user_affinity
SELECT userid, n_ratings FROM user_affinity WHERE NOT has_affinity
