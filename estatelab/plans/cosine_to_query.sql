-- Cosine of (price, distance, bedrooms, bathrooms, garages, lot_size) with (800000, 10, 3, 2, 1, 0.15).
SELECT listing_id, ingested_at,
    CASE WHEN price IS NULL OR isnan(price) OR distance IS NULL OR isnan(distance) OR bedrooms IS NULL
              OR bathrooms IS NULL OR garages IS NULL OR lot_size IS NULL OR isnan(lot_size)
              OR (price * price + distance * distance + bedrooms * bedrooms + bathrooms * bathrooms
                  + garages * garages + lot_size * lot_size) = 0 THEN NULL
         ELSE greatest(-1.0, least(1.0,
              (price * 800000 + distance * 10 + bedrooms * 3 + bathrooms * 2 + garages * 1 + lot_size * 0.15)
              / (sqrt(price * price + distance * distance + bedrooms * bedrooms + bathrooms * bathrooms
                      + garages * garages + lot_size * lot_size)
                 * sqrt(800000.0 * 800000 + 100 + 9 + 4 + 1 + 0.0225)))) END AS score
FROM house_listings
