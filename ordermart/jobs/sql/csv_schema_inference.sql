SELECT file_kind, file_name, position::INTEGER AS position, name AS column_name,
    CASE WHEN valued > integers + decimals THEN 'string'
        WHEN integers > 0 AND integers = records THEN 'bigint' ELSE 'double' END AS inferred_type,
    records - valued AS missing_values, integers AS integer_values, decimals AS decimal_values,
    valued - integers - decimals AS text_values
FROM (
    SELECT file_kind, file_name, position, name, count(line_id) AS records, count(value) AS valued,
        count(*) FILTER (WHERE regexp_full_match(value, '[+-]?[0-9]+')) AS integers,
        count(*) FILTER (WHERE regexp_full_match(value, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)')) AS decimals
    FROM (
        SELECT file_kind, file_name, unnest(range(1, len(header) + 1)) AS position, unnest(header) AS name
        FROM csv_headers
    )
    LEFT JOIN (SELECT * FROM csv_cells WHERE NOT too_long) USING (file_kind, file_name, position, name)
    GROUP BY ALL
)
