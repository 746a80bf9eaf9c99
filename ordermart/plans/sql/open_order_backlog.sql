WITH calendar AS
    (SELECT day::DATE AS day FROM generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY) AS days(day))
SELECT customer_region, day AS calendar_date, count(*) FILTER (WHERE bought = day) AS purchased,
    count(*) FILTER (WHERE received = day) AS delivered,
    count(*) FILTER (WHERE bought <= day AND (received > day OR received IS NULL)) AS open_orders
FROM calendar, (
    SELECT customer_region, purchased_at::DATE AS bought, delivered_at::DATE AS received
    FROM placed_orders
    WHERE year(purchased_at) BETWEEN 2016 AND 2018 AND (delivered_at < purchased_at) IS NOT TRUE
        AND coalesce(lower(order_status), '') NOT IN ('canceled', 'unavailable')
)
GROUP BY ALL
