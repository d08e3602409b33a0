-- uses: dated_purchases
SELECT pcid AS userid, max(dt) AS last_dt, array_to_string(list_sort(list(DISTINCT prdid)), ',') AS prdid
FROM (
    SELECT *
    FROM dated_purchases
    WHERE pcid IS NOT NULL AND prdid IS NOT NULL
    QUALIFY max(day) OVER (PARTITION BY pcid) - day <= 14
)
GROUP BY pcid
