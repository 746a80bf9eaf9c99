SELECT file_kind, file_name, count(*) FILTER (WHERE accepted) AS accepted_rows,
    count(*) FILTER (WHERE NOT accepted) AS rejected_rows,
    coalesce(sum(null_fields) FILTER (WHERE accepted), 0)::BIGINT AS null_fields
FROM (SELECT *, NOT too_long AND bad_column IS NULL AS accepted FROM screened_records)
GROUP BY ALL
