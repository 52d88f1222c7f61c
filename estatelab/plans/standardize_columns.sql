-- uses: listing_flags
, st AS (
    SELECT avg(price) m1, stddev_samp(price) s1, avg(distance) m2, stddev_samp(distance) s2,
           avg(zipcode) m3, stddev_samp(zipcode) s3, avg(bedrooms) m4, stddev_samp(bedrooms) s4,
           avg(bathrooms) m5, stddev_samp(bathrooms) s5, avg(garages) m6, stddev_samp(garages) s6,
           avg(lot_size) m7, stddev_samp(lot_size) s7, avg(property_count) m8, stddev_samp(property_count) s8
    FROM valid_listings
)
SELECT listing_id, ingested_at,
    CASE WHEN s1 > 0 AND NOT m_price THEN (price - m1) / s1 END AS price_norm,
    CASE WHEN s2 > 0 AND NOT m_distance THEN (distance - m2) / s2 END AS distance_norm,
    CASE WHEN s3 > 0 AND NOT m_zipcode THEN (zipcode - m3) / s3 END AS zipcode_norm,
    CASE WHEN s4 > 0 AND NOT m_bedrooms THEN (bedrooms - m4) / s4 END AS bedrooms_norm,
    CASE WHEN s5 > 0 AND NOT m_bathrooms THEN (bathrooms - m5) / s5 END AS bathrooms_norm,
    CASE WHEN s6 > 0 AND NOT m_garages THEN (garages - m6) / s6 END AS garages_norm,
    CASE WHEN s7 > 0 AND NOT m_lot_size THEN (lot_size - m7) / s7 END AS lot_size_norm,
    CASE WHEN s8 > 0 AND NOT m_property_count THEN (property_count - m8) / s8 END AS property_count_norm
FROM rowflags, st
