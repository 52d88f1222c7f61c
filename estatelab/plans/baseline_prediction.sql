-- Mean valid training price per bedroom count (else overall) for each valid test row.
-- Continues coded_listings.sql.
, model_rows AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('17:' || CAST(listing_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS side FROM flagged WHERE valid),
bed AS (SELECT bedrooms, avg(price) AS m FROM model_rows WHERE side = 'train' GROUP BY bedrooms),
overall AS (SELECT avg(price) AS m FROM model_rows WHERE side = 'train'),
baseline AS (
    SELECT t.listing_id, t.ingested_at, t.price, coalesce(b.m, o.m) AS prediction
    FROM model_rows t LEFT JOIN bed b ON b.bedrooms = t.bedrooms CROSS JOIN overall o
    WHERE t.side = 'test'
)
