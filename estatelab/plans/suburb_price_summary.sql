-- uses: registry_match
, per AS (
    SELECT reg_suburb_id, count(*) AS listings,
           count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price) AND price >= 0) AS priced,
           avg(price) FILTER (WHERE price IS NOT NULL AND NOT isnan(price) AND price >= 0) AS mean_price,
           min(price) FILTER (WHERE price IS NOT NULL AND NOT isnan(price) AND price >= 0) AS min_price,
           max(price) FILTER (WHERE price IS NOT NULL AND NOT isnan(price) AND price >= 0) AS max_price
    FROM canon WHERE reg_suburb_id IS NOT NULL GROUP BY reg_suburb_id
)
SELECT s.suburb_id, s.suburb, s.region_name, s.property_count,
       CAST(coalesce(p.listings, 0) AS BIGINT) AS listings, CAST(coalesce(p.priced, 0) AS BIGINT) AS priced,
       p.mean_price, p.min_price, p.max_price
FROM suburb_registry s LEFT JOIN per p ON p.reg_suburb_id = s.suburb_id
