SELECT product_category_name, count(*) FILTER (WHERE price <= 50) AS budget_items,
    count(*) FILTER (WHERE price > 50 AND price <= 200) AS mid_range_items,
    count(*) FILTER (WHERE price > 200 AND price <= 500) AS premium_items,
    count(*) FILTER (WHERE price > 500 OR price IS NULL) AS luxury_items, count(*) AS item_count
FROM delivered_facts WHERE product_key IS NOT NULL GROUP BY ALL
