-- Listings with the registry row of their suburb: equal after trimming,
-- Unicode NFC and case folding.  Regions match after trimming and case folding.
WITH reg AS (
    SELECT suburb_id AS reg_suburb_id, suburb AS reg_suburb, region_name AS reg_region,
           zipcode AS reg_zipcode, property_count AS reg_property_count,
           lower(trim(nfc_normalize(suburb))) AS fold
    FROM suburb_registry
),
canon AS (
    SELECT l.*, r.*
    FROM house_listings l LEFT JOIN reg r ON r.fold = lower(trim(nfc_normalize(l.suburb)))
),
regions AS (
    SELECT DISTINCT region_name AS canon_region, lower(trim(region_name)) AS rfold FROM suburb_registry
)
