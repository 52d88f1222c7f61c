WITH s AS (
    SELECT listing_id, price, CASE WHEN CAST('0x' || substr(md5('17:' || CAST(listing_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS side FROM house_listings
),
per AS (
    SELECT side, count(*) AS rows, count(DISTINCT listing_id) AS listings,
           count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price) AND price >= 0) AS priced_rows,
           avg(price) FILTER (WHERE price IS NOT NULL AND NOT isnan(price) AND price >= 0) AS mean_price
    FROM s GROUP BY side
)
SELECT sides.side, CAST(coalesce(rows, 0) AS BIGINT) AS rows, CAST(coalesce(listings, 0) AS BIGINT) AS listings,
       CAST(coalesce(priced_rows, 0) AS BIGINT) AS priced_rows, mean_price
FROM (VALUES ('train'), ('test')) sides(side) LEFT JOIN per USING (side)
