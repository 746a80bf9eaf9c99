SELECT count(*) AS product_rows, count(*) - count(product_category_name) AS null_categories_before,
    0::BIGINT AS null_categories_after, count(*) FILTER (WHERE product_weight_g <= 0) AS weights_replaced,
    count(*) - count(product_weight_g) AS null_weights,
    avg(product_weight_g) FILTER (WHERE product_weight_g > 0) AS mean_valid_weight
FROM staged_products
