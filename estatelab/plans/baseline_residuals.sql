-- uses: coded_listings baseline_prediction
SELECT listing_id, ingested_at, price, prediction, price - prediction AS difference,
       (price - prediction) * (price - prediction) AS squared_difference
FROM baseline
