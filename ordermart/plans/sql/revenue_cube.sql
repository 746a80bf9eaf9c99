SELECT grouping(year, customer_region, product_category_name)::INTEGER AS grouping_level,
    year, customer_region, product_category_name, round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue,
    count(*) AS item_count, count(DISTINCT order_id) AS order_count
FROM (SELECT *, year(purchased_at)::INTEGER AS year FROM delivered_facts)
GROUP BY CUBE (year, customer_region, product_category_name) HAVING count(*) > 0
