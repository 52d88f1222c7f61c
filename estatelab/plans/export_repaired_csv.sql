-- uses: coded_listings all_donors donor_search repaired_listings
SELECT * FROM repaired
