SELECT 'suburb' AS column_name, suburb AS value, CAST(count(*) AS BIGINT) AS row_count FROM house_listings GROUP BY suburb
UNION ALL
SELECT 'unit_type', unit_type, CAST(count(*) AS BIGINT) FROM house_listings GROUP BY unit_type
UNION ALL
SELECT 'region_name', region_name, CAST(count(*) AS BIGINT) FROM house_listings GROUP BY region_name
