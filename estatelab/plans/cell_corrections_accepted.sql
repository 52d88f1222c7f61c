-- Accepted corrections: the reported column (trimmed, lower-cased) names a
-- correctable column and the trimmed value is a plain decimal number, whole
-- for the three counts.  winners holds the latest per (listing_id, target),
-- ties to the highest correction_id.
WITH classified AS (
    SELECT *,
        CASE lower(trim(column_name))
            WHEN 'price' THEN 'price' WHEN 'distance' THEN 'distance'
            WHEN 'bedrooms' THEN 'bedrooms' WHEN '#bedroom' THEN 'bedrooms'
            WHEN 'bathrooms' THEN 'bathrooms' WHEN '#bathroom' THEN 'bathrooms'
            WHEN 'garages' THEN 'garages' WHEN '#-car garage' THEN 'garages'
            WHEN 'lot_size' THEN 'lot_size' END AS target,
        CASE WHEN regexp_full_match(trim(new_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(trim(new_value) AS DOUBLE) END AS value
    FROM cell_corrections
),
accepted AS (
    SELECT * FROM classified
    WHERE target IS NOT NULL AND value IS NOT NULL
      AND (target NOT IN ('bedrooms', 'bathrooms', 'garages')
           OR (value = floor(value) AND value BETWEEN -2147483648 AND 2147483647))
),
winners AS (
    SELECT listing_id, target, value FROM (
        SELECT *, row_number() OVER (PARTITION BY listing_id, target ORDER BY reported_at DESC, correction_id DESC) AS rk
        FROM accepted) WHERE rk = 1
)
