SELECT file_kind, file_name, line_text, CASE WHEN too_long THEN 'too_many_fields' ELSE 'bad_number' END AS reason,
    CASE WHEN NOT too_long THEN bad_column END AS column_name
FROM screened_records WHERE too_long OR bad_column IS NOT NULL
