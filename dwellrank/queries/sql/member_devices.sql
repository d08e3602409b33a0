-- uses: membership_matches
SELECT pcid AS userid, count(*) AS n_matches, count(DISTINCT cust_no) AS n_customers
FROM membership_matches
GROUP BY pcid
