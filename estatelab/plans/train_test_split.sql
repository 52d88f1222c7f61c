-- Keyed 80/20 side of every row: md5('17:' || listing_id), first 8 hex digits over 2^32.
SELECT listing_id, ingested_at, CASE WHEN CAST('0x' || substr(md5('17:' || CAST(listing_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS side FROM house_listings
