-- Nearest donor by brute force (continues coded_listings.sql and a donor_pool): every invalid
-- row scored against every valid row over the invalid row's good,
-- nonzero-deviation columns, scaled by the valid rows' mean and sample
-- deviation.  Highest score at 9 decimals wins, ties to lowest listing_id then
-- earliest ingested_at.  Defines best (one row per invalid row with a donor),
-- matched (every invalid row with its donor) and donor_values.
, stats AS (
    SELECT avg(price) m1, stddev_samp(price) s1, avg(distance) m2, stddev_samp(distance) s2,
           avg(zipcode) m3, stddev_samp(zipcode) s3, avg(bedrooms) m4, stddev_samp(bedrooms) s4,
           avg(bathrooms) m5, stddev_samp(bathrooms) s5, avg(garages) m6, stddev_samp(garages) s6,
           avg(lot_size) m7, stddev_samp(lot_size) s7, avg(property_count) m8, stddev_samp(property_count) s8,
           avg(suburb_indexed) m9, stddev_samp(suburb_indexed) s9,
           avg(unit_type_indexed) m10, stddev_samp(unit_type_indexed) s10,
           avg(region_name_indexed) m11, stddev_samp(region_name_indexed) s11
    FROM donor_pool
),
z AS (
    SELECT f.rid, f.listing_id, f.ingested_at, f.valid,
        f.price, f.distance, f.zipcode, f.bedrooms, f.bathrooms, f.garages, f.lot_size, f.property_count,
        f.suburb_indexed, f.unit_type_indexed, f.region_name_indexed,
        CASE WHEN NOT b_price AND s1 > 0 THEN (price - m1) / s1 END AS z1,
        CASE WHEN NOT b_distance AND s2 > 0 THEN (distance - m2) / s2 END AS z2,
        CASE WHEN NOT b_zipcode AND s3 > 0 THEN (zipcode - m3) / s3 END AS z3,
        CASE WHEN NOT b_bedrooms AND s4 > 0 THEN (bedrooms - m4) / s4 END AS z4,
        CASE WHEN NOT b_bathrooms AND s5 > 0 THEN (bathrooms - m5) / s5 END AS z5,
        CASE WHEN NOT b_garages AND s6 > 0 THEN (garages - m6) / s6 END AS z6,
        CASE WHEN NOT b_lot_size AND s7 > 0 THEN (lot_size - m7) / s7 END AS z7,
        CASE WHEN NOT b_property_count AND s8 > 0 THEN (property_count - m8) / s8 END AS z8,
        CASE WHEN NOT b_suburb_indexed AND s9 > 0 THEN (suburb_indexed - m9) / s9 END AS z9,
        CASE WHEN NOT b_unit_type_indexed AND s10 > 0 THEN (unit_type_indexed - m10) / s10 END AS z10,
        CASE WHEN NOT b_region_name_indexed AND s11 > 0 THEN (region_name_indexed - m11) / s11 END AS z11
    FROM flagged f, stats
),
q AS (SELECT * FROM z WHERE NOT valid),
d AS (SELECT * FROM z WHERE rid IN (SELECT rid FROM donor_pool)),
pairs AS (
    SELECT q.rid AS qrid, d.rid AS donor_rid, d.listing_id AS donor_id, d.ingested_at AS donor_ingested_at,
        d.price AS t1, d.distance AS t2, d.zipcode AS t3, d.bedrooms AS t4, d.bathrooms AS t5, d.garages AS t6,
        d.lot_size AS t7, d.property_count AS t8, d.suburb_indexed AS t9, d.unit_type_indexed AS t10,
        d.region_name_indexed AS t11,
        coalesce(q.z1 * d.z1, 0) + coalesce(q.z2 * d.z2, 0) + coalesce(q.z3 * d.z3, 0) + coalesce(q.z4 * d.z4, 0)
        + coalesce(q.z5 * d.z5, 0) + coalesce(q.z6 * d.z6, 0) + coalesce(q.z7 * d.z7, 0) + coalesce(q.z8 * d.z8, 0)
        + coalesce(q.z9 * d.z9, 0) + coalesce(q.z10 * d.z10, 0) + coalesce(q.z11 * d.z11, 0) AS num,
        coalesce(q.z1 * q.z1, 0) + coalesce(q.z2 * q.z2, 0) + coalesce(q.z3 * q.z3, 0) + coalesce(q.z4 * q.z4, 0)
        + coalesce(q.z5 * q.z5, 0) + coalesce(q.z6 * q.z6, 0) + coalesce(q.z7 * q.z7, 0) + coalesce(q.z8 * q.z8, 0)
        + coalesce(q.z9 * q.z9, 0) + coalesce(q.z10 * q.z10, 0) + coalesce(q.z11 * q.z11, 0) AS qn2,
        CASE WHEN q.z1 IS NULL THEN 0 ELSE d.z1 * d.z1 END + CASE WHEN q.z2 IS NULL THEN 0 ELSE d.z2 * d.z2 END
        + CASE WHEN q.z3 IS NULL THEN 0 ELSE d.z3 * d.z3 END + CASE WHEN q.z4 IS NULL THEN 0 ELSE d.z4 * d.z4 END
        + CASE WHEN q.z5 IS NULL THEN 0 ELSE d.z5 * d.z5 END + CASE WHEN q.z6 IS NULL THEN 0 ELSE d.z6 * d.z6 END
        + CASE WHEN q.z7 IS NULL THEN 0 ELSE d.z7 * d.z7 END + CASE WHEN q.z8 IS NULL THEN 0 ELSE d.z8 * d.z8 END
        + CASE WHEN q.z9 IS NULL THEN 0 ELSE d.z9 * d.z9 END + CASE WHEN q.z10 IS NULL THEN 0 ELSE d.z10 * d.z10 END
        + CASE WHEN q.z11 IS NULL THEN 0 ELSE d.z11 * d.z11 END AS dn2
    FROM q, d
),
scored AS (
    SELECT qrid, donor_rid, donor_id, donor_ingested_at, t1, t2, t3, t4, t5, t6, t7, t8, t9, t10, t11,
           greatest(-1.0, least(1.0, num / sqrt(qn2 * dn2))) AS score
    FROM pairs WHERE qn2 > 0 AND dn2 > 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY qrid
                                 ORDER BY floor(score * 1e9 + 0.5) DESC, donor_id, donor_ingested_at,
                                          t1, t2, t3, t4, t5, t6, t7, t8, t9, t10, t11) AS rk
    FROM scored
),
best AS (
    SELECT qrid, donor_rid, donor_id, donor_ingested_at, score FROM ranked WHERE rk = 1
),
matched AS (
    SELECT f.*, b.donor_rid, b.donor_id, b.donor_ingested_at, b.score
    FROM flagged f
    LEFT JOIN best b ON b.qrid = f.rid
    WHERE NOT f.valid
),
donor_values AS (
    SELECT rid AS dv_rid,
           price AS d_price, distance AS d_distance, zipcode AS d_zipcode, bedrooms AS d_bedrooms,
           bathrooms AS d_bathrooms, garages AS d_garages, lot_size AS d_lot_size,
           property_count AS d_property_count, suburb_indexed AS d_suburb_indexed,
           unit_type_indexed AS d_unit_type_indexed, region_name_indexed AS d_region_name_indexed
    FROM donor_pool
),
repairs AS (
    SELECT m.*, d.*
    FROM matched m
    LEFT JOIN donor_values d ON d.dv_rid = m.donor_rid
)
