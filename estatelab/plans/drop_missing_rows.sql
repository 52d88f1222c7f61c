-- uses: listing_flags
SELECT listing_id, suburb, unit_type, price, distance, zipcode, bedrooms, bathrooms, garages,
       lot_size, region_name, property_count, listed_at, ingested_at, remarks
FROM rowflags WHERE NOT any_missing
