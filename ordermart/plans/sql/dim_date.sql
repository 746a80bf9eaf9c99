SELECT date_key, full_date, year(full_date)::INTEGER AS year, month(full_date)::INTEGER AS month,
    day(full_date)::INTEGER AS day, hour(full_date)::INTEGER AS hour, monthname(full_date) AS month_name
FROM date_dimension
