-- The Pearson matrix laid out square, rounded half to even at 4 decimals.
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
),
pm AS (
SELECT col_x, col_y,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS corr,
       CAST(count(*) AS BIGINT) AS n_pairs
FROM pairs GROUP BY col_x, col_y
)
SELECT col_x AS column_name,
       round_even(max(corr) FILTER (WHERE col_y = 'price'), 4) AS price,
       round_even(max(corr) FILTER (WHERE col_y = 'distance'), 4) AS distance,
       round_even(max(corr) FILTER (WHERE col_y = 'zipcode'), 4) AS zipcode,
       round_even(max(corr) FILTER (WHERE col_y = 'bedrooms'), 4) AS bedrooms,
       round_even(max(corr) FILTER (WHERE col_y = 'bathrooms'), 4) AS bathrooms,
       round_even(max(corr) FILTER (WHERE col_y = 'garages'), 4) AS garages,
       round_even(max(corr) FILTER (WHERE col_y = 'lot_size'), 4) AS lot_size,
       round_even(max(corr) FILTER (WHERE col_y = 'property_count'), 4) AS property_count
FROM pm GROUP BY col_x
