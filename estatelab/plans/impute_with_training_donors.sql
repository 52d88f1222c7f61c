-- uses: coded_listings training_donors donor_search repaired_listings
SELECT listing_id, CASE WHEN CAST('0x' || substr(md5('17:' || CAST(listing_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS side, price, distance, zipcode, bedrooms, bathrooms, garages, lot_size, property_count, suburb_indexed, unit_type_indexed, region_name_indexed FROM repaired
