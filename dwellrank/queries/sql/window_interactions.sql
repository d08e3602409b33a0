-- uses: all_interactions
SELECT *, DATE '2024-03-10' - day AS age FROM all_interactions WHERE DATE '2024-03-10' - day BETWEEN 0 AND 30
