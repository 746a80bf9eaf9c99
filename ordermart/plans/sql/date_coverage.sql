SELECT count(*) AS distinct_times, min(full_date) AS first_time, max(full_date) AS last_time,
    coalesce(array_to_string(list_sort(list(DISTINCT year(full_date))), ','), '') AS years
FROM date_dimension
