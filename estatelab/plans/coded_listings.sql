-- Coded listings: the eight numbers as doubles, the three category codes
-- (0-based rank by descending row count, ties by code point; null for null)
-- and the row's validity.  Shared prefix of the repair SQL.
WITH counts AS (
    SELECT 'suburb' AS column_name, suburb AS value, count(*) AS n FROM house_listings WHERE suburb IS NOT NULL GROUP BY suburb
    UNION ALL
    SELECT 'unit_type', unit_type, count(*) FROM house_listings WHERE unit_type IS NOT NULL GROUP BY unit_type
    UNION ALL
    SELECT 'region_name', region_name, count(*) FROM house_listings WHERE region_name IS NOT NULL GROUP BY region_name
),
codes AS (
    SELECT column_name, value,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "binary") - 1 AS DOUBLE) AS code
    FROM counts
),
coded_raw AS (
    SELECT row_number() OVER () AS rid, l.listing_id, l.ingested_at,
           CAST(l.price AS DOUBLE) AS price, CAST(l.distance AS DOUBLE) AS distance,
           CAST(l.zipcode AS DOUBLE) AS zipcode, CAST(l.bedrooms AS DOUBLE) AS bedrooms,
           CAST(l.bathrooms AS DOUBLE) AS bathrooms, CAST(l.garages AS DOUBLE) AS garages,
           CAST(l.lot_size AS DOUBLE) AS lot_size, CAST(l.property_count AS DOUBLE) AS property_count,
           cs.code AS suburb_indexed, cu.code AS unit_type_indexed, cr.code AS region_name_indexed
    FROM house_listings l
    LEFT JOIN codes cs ON cs.column_name = 'suburb' AND cs.value = l.suburb
    LEFT JOIN codes cu ON cu.column_name = 'unit_type' AND cu.value = l.unit_type
    LEFT JOIN codes cr ON cr.column_name = 'region_name' AND cr.value = l.region_name
),
coded AS (
    SELECT *,
        (price IS NULL OR isnan(price) OR price < 0) AS b_price,
        (distance IS NULL OR isnan(distance) OR distance < 0) AS b_distance,
        (zipcode IS NULL OR zipcode < 0) AS b_zipcode,
        (bedrooms IS NULL OR bedrooms < 0) AS b_bedrooms,
        (bathrooms IS NULL OR bathrooms < 0) AS b_bathrooms,
        (garages IS NULL OR garages < 0) AS b_garages,
        (lot_size IS NULL OR isnan(lot_size) OR lot_size < 0) AS b_lot_size,
        (property_count IS NULL OR property_count < 0) AS b_property_count,
        (suburb_indexed IS NULL) AS b_suburb_indexed,
        (unit_type_indexed IS NULL) AS b_unit_type_indexed,
        (region_name_indexed IS NULL) AS b_region_name_indexed
    FROM coded_raw
),
flagged AS (
    SELECT *, NOT (b_price OR b_distance OR b_zipcode OR b_bedrooms OR b_bathrooms OR b_garages
                   OR b_lot_size OR b_property_count OR b_suburb_indexed OR b_unit_type_indexed
                   OR b_region_name_indexed) AS valid
    FROM coded
)
