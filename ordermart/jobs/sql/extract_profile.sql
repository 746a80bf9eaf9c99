SELECT kind AS table_name, (SELECT count(*) FROM csv_headers WHERE file_kind = kind) AS file_count,
    (SELECT count(*) FROM csv_records WHERE file_kind = kind) AS row_count,
    count(name)::INTEGER AS column_count, coalesce(string_agg(name, ',' ORDER BY name), '') AS column_names
FROM unnest(['customers', 'products', 'orders', 'order_items']) AS kinds(kind)
LEFT JOIN (SELECT DISTINCT file_kind AS kind, unnest(header) AS name FROM csv_headers) USING (kind)
GROUP BY kind
