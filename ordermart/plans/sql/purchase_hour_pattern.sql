SELECT weekday::INTEGER AS weekday, hour::INTEGER AS hour, count(order_id) AS order_count,
    count(order_id) / nullif(sum(count(order_id)) OVER (), 0) AS order_share
FROM (SELECT * FROM range(1, 8) AS weekdays(weekday), range(24) AS hours(hour))
LEFT JOIN first_orders ON isodow(purchased_at) = weekday AND hour(purchased_at) = hour
GROUP BY weekday, hour
