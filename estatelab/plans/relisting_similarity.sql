WITH versions AS (
    SELECT listing_id FROM house_listings GROUP BY listing_id HAVING count(DISTINCT listed_at) >= 2
),
ordered AS (
    SELECT l.*,
        row_number() OVER (PARTITION BY l.listing_id ORDER BY listed_at, ingested_at,
            price ASC NULLS FIRST, distance ASC NULLS FIRST, bedrooms ASC NULLS FIRST,
            bathrooms ASC NULLS FIRST, garages ASC NULLS FIRST, lot_size ASC NULLS FIRST) AS first_rk,
        row_number() OVER (PARTITION BY l.listing_id ORDER BY listed_at DESC, ingested_at,
            price DESC NULLS LAST, distance DESC NULLS LAST, bedrooms DESC NULLS LAST,
            bathrooms DESC NULLS LAST, garages DESC NULLS LAST, lot_size DESC NULLS LAST) AS last_rk
    FROM house_listings l JOIN versions USING (listing_id)
),
f AS (SELECT * FROM ordered WHERE first_rk = 1),
l AS (SELECT * FROM ordered WHERE last_rk = 1),
j AS (
    SELECT f.listing_id, f.listed_at AS first_listed_at, l.listed_at AS last_listed_at,
        f.price * l.price + f.distance * l.distance + f.bedrooms * l.bedrooms + f.bathrooms * l.bathrooms
            + f.garages * l.garages + f.lot_size * l.lot_size AS dot,
        sqrt(f.price * f.price + f.distance * f.distance + f.bedrooms * f.bedrooms + f.bathrooms * f.bathrooms
            + f.garages * f.garages + f.lot_size * f.lot_size) AS nf,
        sqrt(l.price * l.price + l.distance * l.distance + l.bedrooms * l.bedrooms + l.bathrooms * l.bathrooms
            + l.garages * l.garages + l.lot_size * l.lot_size) AS nl
    FROM f JOIN l USING (listing_id)
)
SELECT listing_id, first_listed_at, last_listed_at,
       CASE WHEN dot IS NULL OR isnan(dot) OR isnan(nf) OR isnan(nl) OR nf = 0 OR nl = 0 THEN NULL
            ELSE greatest(-1.0, least(1.0, dot / (nf * nl))) END AS cosine
FROM j
