-- uses: cell_corrections_accepted
SELECT a.listing_id, a.target AS column_name, CAST(count(*) AS BIGINT) AS corrections,
       CAST(count(DISTINCT a.value) AS BIGINT) AS n_values, any_value(w.value) AS winner
FROM accepted a JOIN winners w ON w.listing_id = a.listing_id AND w.target = a.target
GROUP BY a.listing_id, a.target HAVING count(DISTINCT a.value) >= 2
