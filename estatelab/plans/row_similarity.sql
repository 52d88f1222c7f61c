-- uses: coded_listings
, vstats AS (SELECT avg(price) m1, stddev_samp(price) s1, avg(distance) m2, stddev_samp(distance) s2, avg(zipcode) m3, stddev_samp(zipcode) s3, avg(bedrooms) m4, stddev_samp(bedrooms) s4, avg(bathrooms) m5, stddev_samp(bathrooms) s5, avg(garages) m6, stddev_samp(garages) s6, avg(lot_size) m7, stddev_samp(lot_size) s7, avg(property_count) m8, stddev_samp(property_count) s8, avg(suburb_indexed) m9, stddev_samp(suburb_indexed) s9, avg(unit_type_indexed) m10, stddev_samp(unit_type_indexed) s10, avg(region_name_indexed) m11, stddev_samp(region_name_indexed) s11 FROM flagged WHERE valid),
vz AS (
    SELECT f.*,
        CASE WHEN s1 > 0 THEN (price - m1) / s1 END AS z1,
        CASE WHEN s2 > 0 THEN (distance - m2) / s2 END AS z2,
        CASE WHEN s3 > 0 THEN (zipcode - m3) / s3 END AS z3,
        CASE WHEN s4 > 0 THEN (bedrooms - m4) / s4 END AS z4,
        CASE WHEN s5 > 0 THEN (bathrooms - m5) / s5 END AS z5,
        CASE WHEN s6 > 0 THEN (garages - m6) / s6 END AS z6,
        CASE WHEN s7 > 0 THEN (lot_size - m7) / s7 END AS z7,
        CASE WHEN s8 > 0 THEN (property_count - m8) / s8 END AS z8,
        CASE WHEN s9 > 0 THEN (suburb_indexed - m9) / s9 END AS z9,
        CASE WHEN s10 > 0 THEN (unit_type_indexed - m10) / s10 END AS z10,
        CASE WHEN s11 > 0 THEN (region_name_indexed - m11) / s11 END AS z11
    FROM flagged f, vstats WHERE f.valid
),
qrow AS (SELECT * FROM vz ORDER BY listing_id, ingested_at LIMIT 1),
scored AS (
    SELECT v.rid, v.listing_id, v.ingested_at,
        CASE WHEN (v.price * v.price + v.distance * v.distance + v.zipcode * v.zipcode + v.bedrooms * v.bedrooms + v.bathrooms * v.bathrooms + v.garages * v.garages + v.lot_size * v.lot_size + v.property_count * v.property_count + v.suburb_indexed * v.suburb_indexed + v.unit_type_indexed * v.unit_type_indexed + v.region_name_indexed * v.region_name_indexed) = 0 OR (q.price * q.price + q.distance * q.distance + q.zipcode * q.zipcode + q.bedrooms * q.bedrooms + q.bathrooms * q.bathrooms + q.garages * q.garages + q.lot_size * q.lot_size + q.property_count * q.property_count + q.suburb_indexed * q.suburb_indexed + q.unit_type_indexed * q.unit_type_indexed + q.region_name_indexed * q.region_name_indexed) = 0 THEN NULL
             ELSE greatest(-1.0, least(1.0, (v.price * q.price + v.distance * q.distance + v.zipcode * q.zipcode + v.bedrooms * q.bedrooms + v.bathrooms * q.bathrooms + v.garages * q.garages + v.lot_size * q.lot_size + v.property_count * q.property_count + v.suburb_indexed * q.suburb_indexed + v.unit_type_indexed * q.unit_type_indexed + v.region_name_indexed * q.region_name_indexed) / (sqrt(v.price * v.price + v.distance * v.distance + v.zipcode * v.zipcode + v.bedrooms * v.bedrooms + v.bathrooms * v.bathrooms + v.garages * v.garages + v.lot_size * v.lot_size + v.property_count * v.property_count + v.suburb_indexed * v.suburb_indexed + v.unit_type_indexed * v.unit_type_indexed + v.region_name_indexed * v.region_name_indexed) * sqrt(q.price * q.price + q.distance * q.distance + q.zipcode * q.zipcode + q.bedrooms * q.bedrooms + q.bathrooms * q.bathrooms + q.garages * q.garages + q.lot_size * q.lot_size + q.property_count * q.property_count + q.suburb_indexed * q.suburb_indexed + q.unit_type_indexed * q.unit_type_indexed + q.region_name_indexed * q.region_name_indexed)))) END AS raw_score,
        CASE WHEN (coalesce(v.z1 * v.z1, 0) + coalesce(v.z2 * v.z2, 0) + coalesce(v.z3 * v.z3, 0) + coalesce(v.z4 * v.z4, 0) + coalesce(v.z5 * v.z5, 0) + coalesce(v.z6 * v.z6, 0) + coalesce(v.z7 * v.z7, 0) + coalesce(v.z8 * v.z8, 0) + coalesce(v.z9 * v.z9, 0) + coalesce(v.z10 * v.z10, 0) + coalesce(v.z11 * v.z11, 0)) = 0 OR (coalesce(q.z1 * q.z1, 0) + coalesce(q.z2 * q.z2, 0) + coalesce(q.z3 * q.z3, 0) + coalesce(q.z4 * q.z4, 0) + coalesce(q.z5 * q.z5, 0) + coalesce(q.z6 * q.z6, 0) + coalesce(q.z7 * q.z7, 0) + coalesce(q.z8 * q.z8, 0) + coalesce(q.z9 * q.z9, 0) + coalesce(q.z10 * q.z10, 0) + coalesce(q.z11 * q.z11, 0)) = 0 THEN NULL
             ELSE greatest(-1.0, least(1.0, (coalesce(v.z1 * q.z1, 0) + coalesce(v.z2 * q.z2, 0) + coalesce(v.z3 * q.z3, 0) + coalesce(v.z4 * q.z4, 0) + coalesce(v.z5 * q.z5, 0) + coalesce(v.z6 * q.z6, 0) + coalesce(v.z7 * q.z7, 0) + coalesce(v.z8 * q.z8, 0) + coalesce(v.z9 * q.z9, 0) + coalesce(v.z10 * q.z10, 0) + coalesce(v.z11 * q.z11, 0)) / (sqrt(coalesce(v.z1 * v.z1, 0) + coalesce(v.z2 * v.z2, 0) + coalesce(v.z3 * v.z3, 0) + coalesce(v.z4 * v.z4, 0) + coalesce(v.z5 * v.z5, 0) + coalesce(v.z6 * v.z6, 0) + coalesce(v.z7 * v.z7, 0) + coalesce(v.z8 * v.z8, 0) + coalesce(v.z9 * v.z9, 0) + coalesce(v.z10 * v.z10, 0) + coalesce(v.z11 * v.z11, 0)) * sqrt(coalesce(q.z1 * q.z1, 0) + coalesce(q.z2 * q.z2, 0) + coalesce(q.z3 * q.z3, 0) + coalesce(q.z4 * q.z4, 0) + coalesce(q.z5 * q.z5, 0) + coalesce(q.z6 * q.z6, 0) + coalesce(q.z7 * q.z7, 0) + coalesce(q.z8 * q.z8, 0) + coalesce(q.z9 * q.z9, 0) + coalesce(q.z10 * q.z10, 0) + coalesce(q.z11 * q.z11, 0))))) END AS scaled_score,
        v.rid = q.rid AS is_query
    FROM vz v, qrow q
)
SELECT listing_id, ingested_at, raw_score, scaled_score FROM scored
