-- uses: registry_match
SELECT c.listing_id, c.ingested_at, c.reg_suburb AS suburb,
       CASE WHEN lower(trim(c.unit_type)) <> '' THEN lower(trim(c.unit_type)) END AS unit_type,
       g.canon_region AS region_name, c.reg_suburb IS NOT NULL AS matched
FROM canon c LEFT JOIN regions g ON g.rfold = lower(trim(c.region_name))
