-- Pearson r of price with bedrooms and with bathrooms within each region spelling.
WITH v AS (
    SELECT region_name, CASE WHEN isnan(price) THEN NULL ELSE price END AS p,
           CAST(bedrooms AS DOUBLE) AS bedrooms, CAST(bathrooms AS DOUBLE) AS bathrooms
    FROM house_listings
),
long AS (
    SELECT region_name, 'bedrooms' AS column_name, p, bedrooms AS x FROM v WHERE p IS NOT NULL AND bedrooms IS NOT NULL
    UNION ALL
    SELECT region_name, 'bathrooms', p, bathrooms FROM v WHERE p IS NOT NULL AND bathrooms IS NOT NULL
),
groups AS (
    SELECT DISTINCT region_name, c.column_name FROM house_listings, (VALUES ('bedrooms'), ('bathrooms')) c(column_name)
),
stats AS (
    SELECT region_name, column_name, count(*) AS n, regr_sxx(x, p) AS sxx, regr_syy(x, p) AS syy, regr_sxy(x, p) AS sxy
    FROM long GROUP BY region_name, column_name
)
SELECT g.region_name, g.column_name,
       CASE WHEN s.n >= 2 AND s.sxx > 0 AND s.syy > 0
            THEN greatest(-1.0, least(1.0, s.sxy / sqrt(s.sxx * s.syy))) END AS corr,
       CAST(coalesce(s.n, 0) AS BIGINT) AS n_pairs
FROM groups g LEFT JOIN stats s
  ON s.region_name IS NOT DISTINCT FROM g.region_name AND s.column_name = g.column_name
