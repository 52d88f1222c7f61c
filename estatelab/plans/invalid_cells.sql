-- uses: listing_flags
SELECT listing_id, ingested_at, column_name, bad_value, reason FROM (
    SELECT listing_id, ingested_at, 'price' AS column_name, CAST(price AS DOUBLE) AS bad_value,
           CASE WHEN price IS NULL THEN 'null' WHEN isnan(price) THEN 'nan' ELSE 'negative' END AS reason
    FROM rowflags WHERE m_price OR n_price
    UNION ALL
    SELECT listing_id, ingested_at, 'distance', CAST(distance AS DOUBLE),
           CASE WHEN distance IS NULL THEN 'null' WHEN isnan(distance) THEN 'nan' ELSE 'negative' END
    FROM rowflags WHERE m_distance OR n_distance
    UNION ALL
    SELECT listing_id, ingested_at, 'zipcode', CAST(zipcode AS DOUBLE),
           CASE WHEN zipcode IS NULL THEN 'null' ELSE 'negative' END
    FROM rowflags WHERE m_zipcode OR n_zipcode
    UNION ALL
    SELECT listing_id, ingested_at, 'bedrooms', CAST(bedrooms AS DOUBLE),
           CASE WHEN bedrooms IS NULL THEN 'null' ELSE 'negative' END
    FROM rowflags WHERE m_bedrooms OR n_bedrooms
    UNION ALL
    SELECT listing_id, ingested_at, 'bathrooms', CAST(bathrooms AS DOUBLE),
           CASE WHEN bathrooms IS NULL THEN 'null' ELSE 'negative' END
    FROM rowflags WHERE m_bathrooms OR n_bathrooms
    UNION ALL
    SELECT listing_id, ingested_at, 'garages', CAST(garages AS DOUBLE),
           CASE WHEN garages IS NULL THEN 'null' ELSE 'negative' END
    FROM rowflags WHERE m_garages OR n_garages
    UNION ALL
    SELECT listing_id, ingested_at, 'lot_size', CAST(lot_size AS DOUBLE),
           CASE WHEN lot_size IS NULL THEN 'null' WHEN isnan(lot_size) THEN 'nan' ELSE 'negative' END
    FROM rowflags WHERE m_lot_size OR n_lot_size
    UNION ALL
    SELECT listing_id, ingested_at, 'property_count', CAST(property_count AS DOUBLE),
           CASE WHEN property_count IS NULL THEN 'null' ELSE 'negative' END
    FROM rowflags WHERE m_property_count OR n_property_count
    UNION ALL
    SELECT listing_id, ingested_at, 'suburb', CAST(NULL AS DOUBLE), 'null' FROM rowflags WHERE m_suburb
    UNION ALL
    SELECT listing_id, ingested_at, 'unit_type', CAST(NULL AS DOUBLE), 'null' FROM rowflags WHERE m_unit_type
    UNION ALL
    SELECT listing_id, ingested_at, 'region_name', CAST(NULL AS DOUBLE), 'null' FROM rowflags WHERE m_region_name
)
