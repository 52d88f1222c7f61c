-- uses: coded_listings all_donors donor_search
SELECT listing_id, ingested_at, donor_id, donor_ingested_at, score FROM matched
