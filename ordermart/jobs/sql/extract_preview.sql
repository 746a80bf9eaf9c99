SELECT file_kind AS table_name, record_no::INTEGER AS record_no, file_name,
    unnest(range(1, greatest(len(header), len(fields)) + 1))::INTEGER AS position,
    unnest(header) AS column_name, unnest(fields) AS field_text
FROM (SELECT *, row_number() OVER (PARTITION BY file_kind ORDER BY line_id) AS record_no FROM csv_records)
WHERE record_no <= 2 AND file_kind IN ('customers', 'products', 'orders', 'order_items')
