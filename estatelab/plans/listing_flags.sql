-- Cell flags of every listing row: m_<col> missing (null, or NaN for doubles),
-- n_<col> negative (a number below zero), and per row any_missing,
-- any_negative, bad_cells and valid.
WITH flags AS (
    SELECT *,
        (price IS NULL OR isnan(price)) AS m_price, coalesce(price < 0, false) AS n_price,
        (distance IS NULL OR isnan(distance)) AS m_distance, coalesce(distance < 0, false) AS n_distance,
        (zipcode IS NULL) AS m_zipcode, coalesce(zipcode < 0, false) AS n_zipcode,
        (bedrooms IS NULL) AS m_bedrooms, coalesce(bedrooms < 0, false) AS n_bedrooms,
        (bathrooms IS NULL) AS m_bathrooms, coalesce(bathrooms < 0, false) AS n_bathrooms,
        (garages IS NULL) AS m_garages, coalesce(garages < 0, false) AS n_garages,
        (lot_size IS NULL OR isnan(lot_size)) AS m_lot_size, coalesce(lot_size < 0, false) AS n_lot_size,
        (property_count IS NULL) AS m_property_count, coalesce(property_count < 0, false) AS n_property_count,
        (suburb IS NULL) AS m_suburb, (unit_type IS NULL) AS m_unit_type, (region_name IS NULL) AS m_region_name
    FROM house_listings
),
rowflags AS (
    SELECT *,
        (m_price OR m_distance OR m_zipcode OR m_bedrooms OR m_bathrooms OR m_garages OR m_lot_size
         OR m_property_count OR m_suburb OR m_unit_type OR m_region_name) AS any_missing,
        (n_price OR n_distance OR n_zipcode OR n_bedrooms OR n_bathrooms OR n_garages OR n_lot_size
         OR n_property_count) AS any_negative,
        CAST((m_price OR n_price) AS INT) + CAST((m_distance OR n_distance) AS INT)
        + CAST((m_zipcode OR n_zipcode) AS INT) + CAST((m_bedrooms OR n_bedrooms) AS INT)
        + CAST((m_bathrooms OR n_bathrooms) AS INT) + CAST((m_garages OR n_garages) AS INT)
        + CAST((m_lot_size OR n_lot_size) AS INT) + CAST((m_property_count OR n_property_count) AS INT)
        + CAST(m_suburb AS INT) + CAST(m_unit_type AS INT) + CAST(m_region_name AS INT) AS bad_cells
    FROM flags
),
valid_listings AS (
    SELECT * FROM rowflags WHERE NOT any_missing AND NOT any_negative
)
