SELECT listing_id, ingested_at, suburb, unit_type, price AS max_price
FROM house_listings
WHERE price IS NOT NULL AND NOT isnan(price)
ORDER BY price DESC, listing_id, ingested_at
LIMIT 1
