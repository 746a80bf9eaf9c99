SELECT table_name, column_name, count(ingest_seq) AS row_count,
    count(ingest_seq) - count(text) - count(number) AS null_count,
    count(DISTINCT text) + count(DISTINCT number) AS distinct_count,
    min(length(text))::INTEGER AS min_length, max(length(text))::INTEGER AS max_length,
    min(number) AS min_value, max(number) AS max_value
FROM staged_cells GROUP BY ALL
