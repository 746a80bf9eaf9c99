SELECT table_name, row_count, nullif(row_count, 0) AS max_key, overlong_rows,
    sum(overlong_rows) OVER () = 0 AS published
FROM star_sizes
