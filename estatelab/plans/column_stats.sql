-- uses: listing_flags
SELECT column_name, CAST(n AS BIGINT) AS n, mean, CASE WHEN n >= 2 THEN sd END AS stddev FROM (
    SELECT 'price' AS column_name, count(price) AS n, avg(price) AS mean, stddev_samp(price) AS sd FROM valid_listings
    UNION ALL SELECT 'distance', count(distance), avg(distance), stddev_samp(distance) FROM valid_listings
    UNION ALL SELECT 'zipcode', count(zipcode), avg(zipcode), stddev_samp(zipcode) FROM valid_listings
    UNION ALL SELECT 'bedrooms', count(bedrooms), avg(bedrooms), stddev_samp(bedrooms) FROM valid_listings
    UNION ALL SELECT 'bathrooms', count(bathrooms), avg(bathrooms), stddev_samp(bathrooms) FROM valid_listings
    UNION ALL SELECT 'garages', count(garages), avg(garages), stddev_samp(garages) FROM valid_listings
    UNION ALL SELECT 'lot_size', count(lot_size), avg(lot_size), stddev_samp(lot_size) FROM valid_listings
    UNION ALL SELECT 'property_count', count(property_count), avg(property_count), stddev_samp(property_count)
              FROM valid_listings
)
