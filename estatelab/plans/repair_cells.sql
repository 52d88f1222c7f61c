-- One row per bad cell of each invalid row, with the donor and the copied value.
-- Continues donor_search.sql.
, repair_log AS (
    SELECT listing_id, ingested_at, 'price' AS column_name, price AS old_value, donor_id,
           CASE WHEN donor_id IS NOT NULL THEN d_price END AS new_value FROM repairs WHERE b_price UNION ALL
    SELECT listing_id, ingested_at, 'distance' AS column_name, distance AS old_value, donor_id,
           CASE WHEN donor_id IS NOT NULL THEN d_distance END AS new_value FROM repairs WHERE b_distance UNION ALL
    SELECT listing_id, ingested_at, 'zipcode' AS column_name, zipcode AS old_value, donor_id,
           CASE WHEN donor_id IS NOT NULL THEN d_zipcode END AS new_value FROM repairs WHERE b_zipcode UNION ALL
    SELECT listing_id, ingested_at, 'bedrooms' AS column_name, bedrooms AS old_value, donor_id,
           CASE WHEN donor_id IS NOT NULL THEN d_bedrooms END AS new_value FROM repairs WHERE b_bedrooms UNION ALL
    SELECT listing_id, ingested_at, 'bathrooms' AS column_name, bathrooms AS old_value, donor_id,
           CASE WHEN donor_id IS NOT NULL THEN d_bathrooms END AS new_value FROM repairs WHERE b_bathrooms UNION ALL
    SELECT listing_id, ingested_at, 'garages' AS column_name, garages AS old_value, donor_id,
           CASE WHEN donor_id IS NOT NULL THEN d_garages END AS new_value FROM repairs WHERE b_garages UNION ALL
    SELECT listing_id, ingested_at, 'lot_size' AS column_name, lot_size AS old_value, donor_id,
           CASE WHEN donor_id IS NOT NULL THEN d_lot_size END AS new_value FROM repairs WHERE b_lot_size UNION ALL
    SELECT listing_id, ingested_at, 'property_count' AS column_name, property_count AS old_value, donor_id,
           CASE WHEN donor_id IS NOT NULL THEN d_property_count END AS new_value FROM repairs WHERE b_property_count UNION ALL
    SELECT listing_id, ingested_at, 'suburb' AS column_name, suburb_indexed AS old_value, donor_id,
           CASE WHEN donor_id IS NOT NULL THEN d_suburb_indexed END AS new_value FROM repairs WHERE b_suburb_indexed UNION ALL
    SELECT listing_id, ingested_at, 'unit_type' AS column_name, unit_type_indexed AS old_value, donor_id,
           CASE WHEN donor_id IS NOT NULL THEN d_unit_type_indexed END AS new_value FROM repairs WHERE b_unit_type_indexed UNION ALL
    SELECT listing_id, ingested_at, 'region_name' AS column_name, region_name_indexed AS old_value, donor_id,
           CASE WHEN donor_id IS NOT NULL THEN d_region_name_indexed END AS new_value FROM repairs WHERE b_region_name_indexed
)
