-- uses: pruning_steps
WITH removals AS (
    SELECT userid, brand_cd, n, max(step) // 2 + 1 AS round_no, max(step) % 2 = 0 AS by_user
    FROM pruning_steps
    GROUP BY userid, brand_cd, n
    HAVING max(idle_steps) < 2
), numbers AS (
    SELECT unnest(range(1, coalesce(max(round_no), 0) + 2)) AS round_no FROM removals
)
SELECT round_no::INTEGER AS round_no,
       count(DISTINCT userid) FILTER (by_user) AS users_removed,
       coalesce(sum(n) FILTER (by_user), 0)::BIGINT AS user_rows_removed,
       count(DISTINCT brand_cd) FILTER (NOT by_user) AS brands_removed,
       coalesce(sum(n) FILTER (NOT by_user), 0)::BIGINT AS brand_rows_removed,
       ((SELECT coalesce(sum(n), 0) FROM pruning_steps WHERE step = 0)
           - sum(coalesce(sum(n), 0)) OVER (ORDER BY numbers.round_no))::BIGINT AS rows_left
FROM numbers
LEFT JOIN removals USING (round_no)
GROUP BY numbers.round_no
