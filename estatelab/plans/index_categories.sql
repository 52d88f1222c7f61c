-- uses: coded_listings
SELECT listing_id, ingested_at, suburb_indexed, unit_type_indexed, region_name_indexed FROM coded_raw
