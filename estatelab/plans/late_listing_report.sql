SELECT CAST(date_trunc('month', CAST(listed_at AT TIME ZONE 'UTC' AS TIMESTAMP)) AS DATE) AS listing_month,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(listed_at) > 30 * 86400000000) AS BIGINT) AS late_rows,
       max(epoch_us(ingested_at) - epoch_us(listed_at)) / 86400000000.0 AS max_delay_days
FROM house_listings GROUP BY 1
