-- Pairwise Spearman rho: Pearson r of mid-ranks taken within each pair's complete rows.
WITH v AS (
    SELECT row_number() OVER () AS rid,
        CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
        CASE WHEN isnan(distance) THEN NULL ELSE distance END AS distance,
        CAST(zipcode AS DOUBLE) AS zipcode, CAST(bedrooms AS DOUBLE) AS bedrooms,
        CAST(bathrooms AS DOUBLE) AS bathrooms, CAST(garages AS DOUBLE) AS garages,
        CASE WHEN isnan(lot_size) THEN NULL ELSE lot_size END AS lot_size,
        CAST(property_count AS DOUBLE) AS property_count
    FROM house_listings
),
long AS (
    UNPIVOT v ON price, distance, zipcode, bedrooms, bathrooms, garages, lot_size, property_count
    INTO NAME col VALUE val
),
pairs AS (
    SELECT a.col AS col_x, b.col AS col_y, a.val AS x, b.val AS y
    FROM long a JOIN long b ON a.rid = b.rid
)
,
ranked AS (
    SELECT col_x, col_y,
        rank() OVER (PARTITION BY col_x, col_y ORDER BY x)
            + (count(*) OVER (PARTITION BY col_x, col_y, x) - 1) / 2.0 AS rx,
        rank() OVER (PARTITION BY col_x, col_y ORDER BY y)
            + (count(*) OVER (PARTITION BY col_x, col_y, y) - 1) / 2.0 AS ry
    FROM pairs
)
SELECT col_x, col_y,
       CASE WHEN count(*) >= 2 AND var_pop(rx) > 0 AND var_pop(ry) > 0
            THEN greatest(-1.0, least(1.0, corr(rx, ry))) END AS corr,
       CAST(count(*) AS BIGINT) AS n_pairs
FROM ranked GROUP BY col_x, col_y
