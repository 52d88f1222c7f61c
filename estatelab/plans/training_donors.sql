-- Donors and scaling statistics: valid rows on the training side of the keyed split.
, donor_pool AS (SELECT * FROM flagged WHERE valid AND CASE WHEN CAST('0x' || substr(md5('17:' || CAST(listing_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END = 'train')
