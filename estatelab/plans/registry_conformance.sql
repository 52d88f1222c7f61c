-- uses: registry_match
SELECT listing_id, ingested_at, 'unknown_suburb' AS issue, trim(suburb) AS listed_value,
       CAST(NULL AS VARCHAR) AS registry_value
FROM canon WHERE suburb IS NOT NULL AND reg_suburb IS NULL
UNION ALL
SELECT listing_id, ingested_at, 'region', trim(region_name), reg_region
FROM canon WHERE reg_suburb IS NOT NULL AND region_name IS NOT NULL
  AND lower(trim(region_name)) <> lower(trim(reg_region))
UNION ALL
SELECT listing_id, ingested_at, 'zipcode', CAST(zipcode AS VARCHAR), CAST(reg_zipcode AS VARCHAR)
FROM canon WHERE reg_suburb IS NOT NULL AND zipcode <> reg_zipcode
UNION ALL
SELECT listing_id, ingested_at, 'property_count', CAST(property_count AS VARCHAR), CAST(reg_property_count AS VARCHAR)
FROM canon WHERE reg_suburb IS NOT NULL AND property_count <> reg_property_count
