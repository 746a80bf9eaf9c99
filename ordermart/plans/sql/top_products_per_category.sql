SELECT product_category_name,
    (row_number() OVER (PARTITION BY product_category_name ORDER BY revenue DESC, product_id NULLS LAST))::INTEGER
        AS position,
    product_id, revenue, times_sold
FROM (
    SELECT product_category_name, product_id, round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue,
        count(*) AS times_sold
    FROM delivered_facts WHERE product_key IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 10
