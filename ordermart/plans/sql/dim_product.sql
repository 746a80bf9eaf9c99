SELECT product_key, product_id, product_category_name, product_weight_g, weight_category FROM product_dimension
