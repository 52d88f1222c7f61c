SELECT suburb, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT property_count) AS BIGINT) AS n_counts,
       min(property_count) AS min_count, max(property_count) AS max_count,
       count(DISTINCT property_count) <= 1 AS holds
FROM house_listings GROUP BY suburb
