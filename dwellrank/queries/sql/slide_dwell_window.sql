-- uses: all_interactions
WITH states AS (
    SELECT userid, brand_cd,
           nullif(count(*) FILTER (in_old), 0) AS old_events, sum(dwell) FILTER (in_old) AS old_stay,
           nullif(count(*) FILTER (in_new), 0) AS new_events, sum(dwell) FILTER (in_new) AS new_stay
    FROM (
        SELECT *, DATE '2024-03-09' - day BETWEEN 0 AND 30 AND logged_at < TIMESTAMP '2024-03-10' AS in_old,
                  DATE '2024-03-10' - day BETWEEN 0 AND 30 AND logged_at < TIMESTAMP '2024-03-11' AS in_new
        FROM all_interactions
    )
    GROUP BY userid, brand_cd
)
SELECT userid, brand_cd,
       CASE WHEN old_events IS NULL THEN 'insert' WHEN new_events IS NULL THEN 'delete' ELSE 'update' END
           AS change_kind,
       old_events, old_stay, new_events, new_stay
FROM states
WHERE old_events IS DISTINCT FROM new_events OR old_stay IS DISTINCT FROM new_stay
