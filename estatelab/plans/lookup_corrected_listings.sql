SELECT l.listing_id, l.suburb, l.unit_type, l.price, l.distance, l.zipcode, l.bedrooms, l.bathrooms,
       l.garages, l.lot_size, l.region_name, l.property_count, l.listed_at, l.ingested_at, l.remarks,
       CAST(c.n AS BIGINT) AS n_corrections
FROM house_listings l
JOIN (SELECT listing_id, count(*) AS n FROM cell_corrections GROUP BY listing_id) c USING (listing_id)
