-- uses: registry_match
, flagged AS (
    SELECT reg_suburb, reg_region,
        CAST((price IS NULL OR isnan(price) OR price < 0) AS INT)
        + CAST((distance IS NULL OR isnan(distance) OR distance < 0) AS INT)
        + CAST((zipcode IS NULL OR zipcode < 0) AS INT) + CAST((bedrooms IS NULL OR bedrooms < 0) AS INT)
        + CAST((bathrooms IS NULL OR bathrooms < 0) AS INT) + CAST((garages IS NULL OR garages < 0) AS INT)
        + CAST((lot_size IS NULL OR isnan(lot_size) OR lot_size < 0) AS INT)
        + CAST((property_count IS NULL OR property_count < 0) AS INT)
        + CAST(suburb IS NULL AS INT) + CAST(unit_type IS NULL AS INT) + CAST(region_name IS NULL AS INT) AS bad
    FROM canon
)
SELECT reg_suburb AS suburb, reg_region AS region_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE bad > 0) AS BIGINT) AS invalid_rows, CAST(sum(bad) AS BIGINT) AS bad_cells
FROM flagged GROUP BY reg_suburb, reg_region
