-- uses: listing_flags
, st AS (SELECT avg(price) AS mu_price, stddev_samp(price) AS sd_price, avg(distance) AS mu_distance, stddev_samp(distance) AS sd_distance, avg(zipcode) AS mu_zipcode, stddev_samp(zipcode) AS sd_zipcode, avg(bedrooms) AS mu_bedrooms, stddev_samp(bedrooms) AS sd_bedrooms, avg(bathrooms) AS mu_bathrooms, stddev_samp(bathrooms) AS sd_bathrooms, avg(garages) AS mu_garages, stddev_samp(garages) AS sd_garages, avg(lot_size) AS mu_lot_size, stddev_samp(lot_size) AS sd_lot_size, avg(property_count) AS mu_property_count, stddev_samp(property_count) AS sd_property_count FROM valid_listings),
z AS (
    SELECT
        CASE WHEN sd_price > 0 THEN (price - mu_price) / sd_price END AS price,
        CASE WHEN sd_distance > 0 THEN (distance - mu_distance) / sd_distance END AS distance,
        CASE WHEN sd_zipcode > 0 THEN (zipcode - mu_zipcode) / sd_zipcode END AS zipcode,
        CASE WHEN sd_bedrooms > 0 THEN (bedrooms - mu_bedrooms) / sd_bedrooms END AS bedrooms,
        CASE WHEN sd_bathrooms > 0 THEN (bathrooms - mu_bathrooms) / sd_bathrooms END AS bathrooms,
        CASE WHEN sd_garages > 0 THEN (garages - mu_garages) / sd_garages END AS garages,
        CASE WHEN sd_lot_size > 0 THEN (lot_size - mu_lot_size) / sd_lot_size END AS lot_size,
        CASE WHEN sd_property_count > 0 THEN (property_count - mu_property_count) / sd_property_count END AS property_count
    FROM valid_listings, st
),
allstats AS (
    SELECT 'price' AS column_name, 'raw' AS stage, count(price) AS cnt, min(price) AS lo, max(price) AS hi, avg(price) AS mean, stddev_samp(price) AS sd FROM valid_listings UNION ALL
    SELECT 'distance' AS column_name, 'raw' AS stage, count(distance) AS cnt, min(distance) AS lo, max(distance) AS hi, avg(distance) AS mean, stddev_samp(distance) AS sd FROM valid_listings UNION ALL
    SELECT 'zipcode' AS column_name, 'raw' AS stage, count(zipcode) AS cnt, min(zipcode) AS lo, max(zipcode) AS hi, avg(zipcode) AS mean, stddev_samp(zipcode) AS sd FROM valid_listings UNION ALL
    SELECT 'bedrooms' AS column_name, 'raw' AS stage, count(bedrooms) AS cnt, min(bedrooms) AS lo, max(bedrooms) AS hi, avg(bedrooms) AS mean, stddev_samp(bedrooms) AS sd FROM valid_listings UNION ALL
    SELECT 'bathrooms' AS column_name, 'raw' AS stage, count(bathrooms) AS cnt, min(bathrooms) AS lo, max(bathrooms) AS hi, avg(bathrooms) AS mean, stddev_samp(bathrooms) AS sd FROM valid_listings UNION ALL
    SELECT 'garages' AS column_name, 'raw' AS stage, count(garages) AS cnt, min(garages) AS lo, max(garages) AS hi, avg(garages) AS mean, stddev_samp(garages) AS sd FROM valid_listings UNION ALL
    SELECT 'lot_size' AS column_name, 'raw' AS stage, count(lot_size) AS cnt, min(lot_size) AS lo, max(lot_size) AS hi, avg(lot_size) AS mean, stddev_samp(lot_size) AS sd FROM valid_listings UNION ALL
    SELECT 'property_count' AS column_name, 'raw' AS stage, count(property_count) AS cnt, min(property_count) AS lo, max(property_count) AS hi, avg(property_count) AS mean, stddev_samp(property_count) AS sd FROM valid_listings UNION ALL
    SELECT 'price', 'scaled', count(price), min(price), max(price), avg(price), stddev_samp(price) FROM z UNION ALL
    SELECT 'distance', 'scaled', count(distance), min(distance), max(distance), avg(distance), stddev_samp(distance) FROM z UNION ALL
    SELECT 'zipcode', 'scaled', count(zipcode), min(zipcode), max(zipcode), avg(zipcode), stddev_samp(zipcode) FROM z UNION ALL
    SELECT 'bedrooms', 'scaled', count(bedrooms), min(bedrooms), max(bedrooms), avg(bedrooms), stddev_samp(bedrooms) FROM z UNION ALL
    SELECT 'bathrooms', 'scaled', count(bathrooms), min(bathrooms), max(bathrooms), avg(bathrooms), stddev_samp(bathrooms) FROM z UNION ALL
    SELECT 'garages', 'scaled', count(garages), min(garages), max(garages), avg(garages), stddev_samp(garages) FROM z UNION ALL
    SELECT 'lot_size', 'scaled', count(lot_size), min(lot_size), max(lot_size), avg(lot_size), stddev_samp(lot_size) FROM z UNION ALL
    SELECT 'property_count', 'scaled', count(property_count), min(property_count), max(property_count), avg(property_count), stddev_samp(property_count) FROM z
)
SELECT column_name, stage, CAST(cnt AS BIGINT) AS count, CAST(lo AS DOUBLE) AS min, CAST(hi AS DOUBLE) AS max,
       mean, CASE WHEN cnt >= 2 THEN sd END AS stddev
FROM allstats
