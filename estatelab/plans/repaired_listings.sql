-- The repaired eleven-column table: valid rows unchanged, bad cells of
-- invalid rows replaced by the donor's value.  Continues donor_search.sql.
, repaired AS (
    SELECT listing_id, price, distance, zipcode, bedrooms, bathrooms, garages, lot_size, property_count, suburb_indexed, unit_type_indexed, region_name_indexed FROM flagged WHERE valid
    UNION ALL
    SELECT listing_id,
        CASE WHEN b_price AND donor_id IS NOT NULL THEN d_price ELSE price END AS price,
        CASE WHEN b_distance AND donor_id IS NOT NULL THEN d_distance ELSE distance END AS distance,
        CASE WHEN b_zipcode AND donor_id IS NOT NULL THEN d_zipcode ELSE zipcode END AS zipcode,
        CASE WHEN b_bedrooms AND donor_id IS NOT NULL THEN d_bedrooms ELSE bedrooms END AS bedrooms,
        CASE WHEN b_bathrooms AND donor_id IS NOT NULL THEN d_bathrooms ELSE bathrooms END AS bathrooms,
        CASE WHEN b_garages AND donor_id IS NOT NULL THEN d_garages ELSE garages END AS garages,
        CASE WHEN b_lot_size AND donor_id IS NOT NULL THEN d_lot_size ELSE lot_size END AS lot_size,
        CASE WHEN b_property_count AND donor_id IS NOT NULL THEN d_property_count ELSE property_count END AS property_count,
        CASE WHEN b_suburb_indexed AND donor_id IS NOT NULL THEN d_suburb_indexed ELSE suburb_indexed END AS suburb_indexed,
        CASE WHEN b_unit_type_indexed AND donor_id IS NOT NULL THEN d_unit_type_indexed ELSE unit_type_indexed END AS unit_type_indexed,
        CASE WHEN b_region_name_indexed AND donor_id IS NOT NULL THEN d_region_name_indexed ELSE region_name_indexed END AS region_name_indexed
    FROM repairs
)
