-- Views that the other statements share, as common table expressions over the source tables.

-- Every text that is put in title case, and every text that is a real time.
titles AS (
    SELECT text, coalesce(array_to_string(
        list_transform(regexp_extract_all(text, '\p{L}+|\P{L}+'), lambda run: upper(run[1]) || lower(run[2:])), ''
    ), '') AS title
    FROM (
        SELECT customer_city AS text FROM raw_customers UNION SELECT customer_city FROM customer_updates
        UNION SELECT order_status FROM raw_orders UNION SELECT order_status FROM order_updates
    )
    WHERE text IS NOT NULL
),
order_rows AS (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM order_updates),
real_times AS (
    SELECT DISTINCT text, try_strptime(text, '%Y-%m-%d %H:%M:%S') AS moment
    FROM (
        SELECT unnest([
            order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date, order_estimated_delivery_date
        ]) AS text
        FROM order_rows
    )
    WHERE strftime(moment, '%Y-%m-%d %H:%M:%S') = text AND length(text) = 19 AND year(moment) > 0
),

-- The clean layer, and the order feed cleaned in the same way.
cleaned_customers AS (
    SELECT ingest_seq, customer_id, customer_unique_id, title AS customer_city,
        upper(c.customer_state) AS customer_state, coalesce(region_name, 'Other') AS customer_region
    FROM raw_customers c
    LEFT JOIN titles ON text = c.customer_city
    LEFT JOIN state_regions ON state_code = upper(c.customer_state)
),
staged_products AS (
    SELECT * REPLACE (if(isnan(product_weight_g), NULL, product_weight_g) AS product_weight_g) FROM raw_products
),
cleaned_products AS (
    SELECT *, CASE WHEN product_weight_g <= 500 THEN 'Light' WHEN product_weight_g <= 5000 THEN 'Medium'
        ELSE 'Heavy' END
        AS weight_category
    FROM (
        SELECT * REPLACE (
            coalesce(product_category_name, 'Unknown') AS product_category_name,
            CASE WHEN product_weight_g <= 0
                THEN (SELECT avg(product_weight_g) FROM staged_products WHERE product_weight_g > 0)
                ELSE product_weight_g END AS product_weight_g
        )
        FROM staged_products
    )
),
parsed_order_rows AS (
    SELECT ingest_seq, update_id, updated_at, order_id, customer_id, title AS order_status,
        lower(o.order_status) = 'delivered' AS is_delivered,
        purchase.moment AS purchased_at, approval.moment AS approved_at, carrier.moment AS shipped_at,
        delivery.moment AS delivered_at, promise.moment AS promised_at,
        floor((epoch(delivery.moment) - epoch(purchase.moment)) / 86400) AS delivery_time_days
    FROM order_rows o
    LEFT JOIN titles ON titles.text = o.order_status
    LEFT JOIN real_times purchase ON purchase.text = order_purchase_timestamp
    LEFT JOIN real_times approval ON approval.text = order_approved_at
    LEFT JOIN real_times carrier ON carrier.text = order_delivered_carrier_date
    LEFT JOIN real_times delivery ON delivery.text = order_delivered_customer_date
    LEFT JOIN real_times promise ON promise.text = order_estimated_delivery_date
),
cleaned_orders AS (SELECT * FROM parsed_order_rows WHERE update_id IS NULL),
cleaned_updates AS (SELECT * FROM parsed_order_rows WHERE update_id IS NOT NULL AND order_id IS NOT NULL),
staged_items AS (
    SELECT * REPLACE (
        if(isnan(price), NULL, price) AS price, if(isnan(freight_value), NULL, freight_value) AS freight_value
    )
    FROM raw_order_items
),
cleaned_items AS (
    SELECT *, price + freight_value AS total_amount,
        price::VARCHAR::DECIMAL(36, 12) + freight_value::VARCHAR::DECIMAL(36, 12) AS amount,
        CASE WHEN price <= 50 THEN 'Budget' WHEN price <= 200 THEN 'Mid-Range' WHEN price <= 500 THEN 'Premium'
            ELSE 'Luxury' END AS price_category
    FROM staged_items
),

-- One row per id.
first_orders AS (
    SELECT * FROM cleaned_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
),
latest_updates AS (
    SELECT * FROM cleaned_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
),
updated_orders AS (
    SELECT * FROM cleaned_orders ANTI JOIN latest_updates USING (order_id) UNION ALL SELECT * FROM latest_updates
),

-- The star schema, with the fact widened by everything that its rows were joined to.
customer_dimension AS (
    SELECT row_number() OVER (ORDER BY ingest_seq) AS customer_key, *
    FROM (SELECT * FROM cleaned_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingest_seq) = 1)
),
product_dimension AS (
    SELECT row_number() OVER (ORDER BY ingest_seq) AS product_key, *
    FROM (SELECT * FROM cleaned_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingest_seq) = 1)
),
date_dimension AS (
    SELECT row_number() OVER (ORDER BY full_date) AS date_key, full_date
    FROM (SELECT DISTINCT purchased_at AS full_date FROM cleaned_orders WHERE purchased_at IS NOT NULL)
),
location_dimension AS (
    SELECT row_number() OVER (ORDER BY customer_state NULLS LAST, customer_city NULLS LAST) AS location_key, *
    FROM (SELECT DISTINCT customer_city, customer_state, customer_region FROM cleaned_customers)
),
facts AS (
    SELECT i.ingest_seq AS item_seq, o.ingest_seq AS order_seq, c.ingest_seq AS customer_seq,
        i.* EXCLUDE (ingest_seq), o.customer_id, o.order_status, o.is_delivered, o.purchased_at, o.delivery_time_days,
        c.customer_city, c.customer_state, coalesce(c.customer_region, 'Other') AS customer_region,
        coalesce(p.product_category_name, 'Unknown') AS product_category_name, p.weight_category,
        customer_key, product_key, date_key, location_key
    FROM cleaned_items i
    LEFT JOIN cleaned_orders o ON o.order_id IS NOT DISTINCT FROM i.order_id
    LEFT JOIN cleaned_customers c ON c.customer_id IS NOT DISTINCT FROM o.customer_id
    LEFT JOIN customer_dimension k ON k.customer_id IS NOT DISTINCT FROM o.customer_id
    LEFT JOIN product_dimension p ON p.product_id IS NOT DISTINCT FROM i.product_id
    LEFT JOIN date_dimension d ON d.full_date = o.purchased_at
    LEFT JOIN location_dimension l
        ON l.customer_city IS NOT DISTINCT FROM c.customer_city AND l.customer_state IS NOT DISTINCT
        FROM c.customer_state
),
delivered_facts AS (SELECT * FROM facts WHERE is_delivered),
star_sizes AS (
    SELECT 'dim_customer' AS table_name, count(*) AS row_count, count(*) FILTER (
        WHERE length(customer_id) > 255 OR length(customer_city) > 255 OR length(customer_state) > 10
            OR length(customer_region) > 50
    ) AS overlong_rows
    FROM customer_dimension
    UNION ALL
    SELECT 'dim_product', count(*), count(*) FILTER (WHERE length(product_id) > 255
        OR length(product_category_name) > 255)
    FROM product_dimension
    UNION ALL
    SELECT 'dim_date', count(*), 0 FROM date_dimension
    UNION ALL
    SELECT 'dim_location', count(*),
        count(*) FILTER (WHERE length(customer_city) > 255 OR length(customer_state) > 10
            OR length(customer_region) > 50)
    FROM location_dimension
    UNION ALL
    SELECT 'fact_sales', count(*), count(*) FILTER (WHERE length(order_id) > 255 OR length(order_status) > 50)
    FROM facts
),

-- Orders with their customer, and persons with their completed orders.
placed_orders AS (
    SELECT o.*, nullif(customer_unique_id, repeat('0', 32)) AS person, customer_state,
        coalesce(customer_region, 'Other') AS customer_region, customer_key IS NOT NULL AS has_customer
    FROM first_orders o LEFT JOIN customer_dimension USING (customer_id)
),
completed_orders AS (
    SELECT * FROM placed_orders WHERE is_delivered AND year(purchased_at) BETWEEN 2016 AND 2018 AND person IS NOT NULL
),
order_amounts AS (SELECT order_id, sum(amount) AS amount FROM cleaned_items GROUP BY ALL),

-- Products that share orders.
basket_members AS (
    SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
copurchases AS (
    SELECT x.product_id AS a, y.product_id AS b, count(*) AS shared
    FROM basket_members x JOIN basket_members y USING (order_id)
    WHERE x.product_id <> y.product_id
    GROUP BY ALL
),

-- Every staged row against every audit rule, and every staged value. An empty table is padded with
-- one row of nulls, so that its rules and columns still appear.
audit_checks AS (
    SELECT 'customers' AS table_name, ingest_seq, unnest([
        ('duplicate', 'customer_id', row_number() OVER (PARTITION BY customer_id ORDER BY ingest_seq) > 1),
        ('missing', 'customer_id', customer_id IS NULL),
        ('missing', 'customer_city', customer_city IS NULL),
        ('missing', 'customer_state', customer_state IS NULL)
    ]) AS verdict
    FROM raw_customers RIGHT JOIN (SELECT 1) ON true
    UNION ALL
    SELECT 'products', ingest_seq, unnest([
        ('duplicate', 'product_id', row_number() OVER (PARTITION BY product_id ORDER BY ingest_seq) > 1),
        ('missing', 'product_id', product_id IS NULL),
        ('missing', 'product_category_name', product_category_name IS NULL),
        ('not_positive', 'product_weight_g', product_weight_g <= 0)
    ])
    FROM staged_products RIGHT JOIN (SELECT 1) ON true
    UNION ALL
    SELECT 'orders', ingest_seq, unnest([
        ('duplicate', 'order_id', row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) > 1),
        ('missing', 'order_id', order_id IS NULL),
        ('missing', 'customer_id', customer_id IS NULL),
        ('missing', 'order_status', order_status IS NULL),
        ('missing', 'order_purchase_timestamp', order_purchase_timestamp IS NULL),
        ('invalid_status', 'order_status', coalesce(order_status, '') NOT IN
            ('approved', 'canceled', 'created', 'delivered', 'invoiced', 'processing', 'shipped', 'unavailable')),
        ('unparseable', 'order_purchase_timestamp', moment IS NULL),
        ('future', 'order_purchase_timestamp', moment > TIMESTAMP '2026-01-01'),
        ('too_old', 'order_purchase_timestamp', moment < TIMESTAMP '2016-01-01'),
        ('too_new', 'order_purchase_timestamp', moment > TIMESTAMP '2019-01-01')
    ])
    FROM raw_orders LEFT JOIN real_times ON text = order_purchase_timestamp RIGHT JOIN (SELECT 1) ON true
    UNION ALL
    SELECT 'order_items', ingest_seq, unnest([
        ('duplicate', 'order_id+order_item_id',
            row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY ingest_seq) > 1),
        ('missing', 'order_id', order_id IS NULL),
        ('missing', 'product_id', product_id IS NULL),
        ('missing', 'price', price IS NULL),
        ('not_positive', 'price', price <= 0),
        ('negative', 'freight_value', freight_value < 0)
    ])
    FROM staged_items RIGHT JOIN (SELECT 1) ON true
),
staged_cells AS (
    SELECT 'customers' AS table_name, ingest_seq, column_name, text, NULL::DOUBLE AS number, true AS is_text
    FROM (SELECT c.* FROM raw_customers c RIGHT JOIN (SELECT 1) ON true)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (ingest_seq))))
    UNION ALL
    SELECT 'orders', ingest_seq, column_name, text, NULL, true
    FROM (SELECT o.* FROM raw_orders o RIGHT JOIN (SELECT 1) ON true)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (ingest_seq))))
    UNION ALL
    SELECT 'products', ingest_seq,
        unnest(['product_id', 'product_category_name', 'product_description', 'product_weight_g']),
        unnest([product_id, product_category_name, product_description, NULL]),
        unnest([NULL, NULL, NULL, product_weight_g]), unnest([true, true, true, false])
    FROM staged_products RIGHT JOIN (SELECT 1) ON true
    UNION ALL
    SELECT 'order_items', ingest_seq, unnest(['order_id', 'product_id', 'order_item_id', 'price', 'freight_value']),
        unnest([order_id, product_id, NULL, NULL, NULL]),
        unnest([NULL, NULL, order_item_id, price, freight_value]), unnest([true, true, false, false, false])
    FROM staged_items RIGHT JOIN (SELECT 1) ON true
),

-- The CSV export: its headers, its records, and each record's value for each column of its header.
csv_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || content, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda field: replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
            || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
    ) AS fields
    FROM (
        SELECT *, line_id = min(line_id) OVER (PARTITION BY file_kind, file_name) AS is_header,
            CASE WHEN is_header AND line_text[1] = chr(65279) THEN line_text[2:] ELSE line_text END AS content
        FROM export_lines WHERE line_text <> ''
    )
),
csv_headers AS (SELECT file_kind, file_name, fields AS header FROM csv_lines WHERE is_header),
csv_records AS (
    SELECT *, len(fields) > len(header) AS too_long
    FROM csv_lines JOIN csv_headers USING (file_kind, file_name) WHERE NOT is_header
),
csv_cells AS (
    SELECT * EXCLUDE (field), CASE WHEN field NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
        'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN field END AS value
    FROM (
        SELECT line_id, file_kind, file_name, line_text, too_long, unnest(range(1, len(header) + 1)) AS position,
            unnest(header) AS name, unnest(fields[:len(header)]) AS field
        FROM csv_records
    )
),
screened_records AS (
    SELECT line_id, file_kind, file_name, line_text, too_long, count(*) - count(value) AS null_fields,
        list(name ORDER BY position) AS names, list(value ORDER BY position) AS cells,
        min(name) FILTER (WHERE value IS NOT NULL AND CASE
            WHEN name IN ('price', 'freight_value', 'product_weight_g')
                THEN NOT regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            WHEN name = 'order_item_id'
                THEN NOT regexp_full_match(value, '[+-]?[0-9]+') OR try_cast(value AS INTEGER) IS NULL
        END) AS bad_column
    FROM csv_cells
    WHERE file_kind IN ('customers', 'products', 'orders', 'order_items')
    GROUP BY ALL
),
staged_records AS (
    SELECT 'stg_' || file_kind AS table_name, file_name,
        cells[list_position(names, 'customer_id')] AS customer_id,
        cells[list_position(names, 'customer_unique_id')] AS customer_unique_id,
        cells[list_position(names, 'customer_city')] AS customer_city,
        cells[list_position(names, 'customer_state')] AS customer_state,
        cells[list_position(names, 'product_id')] AS product_id,
        cells[list_position(names, 'product_category_name')] AS product_category_name,
        cells[list_position(names, 'product_weight_g')]::DOUBLE AS product_weight_g,
        cells[list_position(names, 'product_description')] AS product_description,
        cells[list_position(names, 'order_id')] AS order_id,
        cells[list_position(names, 'order_status')] AS order_status,
        cells[list_position(names, 'order_purchase_timestamp')] AS order_purchase_timestamp,
        cells[list_position(names, 'order_approved_at')] AS order_approved_at,
        cells[list_position(names, 'order_delivered_carrier_date')] AS order_delivered_carrier_date,
        cells[list_position(names, 'order_delivered_customer_date')] AS order_delivered_customer_date,
        cells[list_position(names, 'order_estimated_delivery_date')] AS order_estimated_delivery_date,
        cells[list_position(names, 'order_item_id')]::INTEGER AS order_item_id,
        cells[list_position(names, 'price')]::DOUBLE AS price,
        cells[list_position(names, 'freight_value')]::DOUBLE AS freight_value
    FROM screened_records WHERE NOT too_long AND bad_column IS NULL
)
