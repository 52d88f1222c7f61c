-- uses: coded_listings
SELECT c.column_name, c.value, c.code, CAST(n.n AS BIGINT) AS row_count
FROM codes c JOIN counts n ON n.column_name = c.column_name AND n.value = c.value
