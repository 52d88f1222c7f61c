-- uses: listing_flags
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE any_missing) AS BIGINT) AS missing_rows,
       CAST(count(*) FILTER (WHERE any_negative) AS BIGINT) AS negative_rows,
       CAST(count(*) FILTER (WHERE any_missing OR any_negative) AS BIGINT) AS invalid_rows,
       CAST(count(*) FILTER (WHERE NOT (any_missing OR any_negative)) AS BIGINT) AS valid_rows,
       CAST(coalesce(sum(bad_cells), 0) AS BIGINT) AS bad_cells
FROM rowflags
