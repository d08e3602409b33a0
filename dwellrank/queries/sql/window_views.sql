-- uses: dated_views
SELECT * FROM dated_views WHERE DATE '2024-03-10' - day BETWEEN 0 AND 30
