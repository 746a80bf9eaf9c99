WITH RECURSIVE catalogue AS (
    SELECT product_id, product_category_name FROM raw_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingest_seq) = 1
),
labelled(product_id, category, step, support) USING KEY (product_id) AS (
    SELECT product_id, product_category_name, 0, 0::BIGINT FROM catalogue WHERE product_category_name IS NOT NULL
    UNION ALL
    (
        SELECT a, first(category ORDER BY support DESC, category), (SELECT max(step) + 1 FROM labelled), max(support)
        FROM (
            SELECT a, category, sum(shared)::BIGINT AS support
            FROM copurchases JOIN recurring.labelled voter ON voter.product_id = b
            WHERE a IN (SELECT product_id FROM catalogue) AND a NOT IN (SELECT product_id FROM recurring.labelled)
            GROUP BY ALL
        )
        GROUP BY a
    )
)
SELECT product_id, category AS proposed_category, step AS filled_in_round, support
FROM catalogue LEFT JOIN labelled USING (product_id) WHERE product_category_name IS NULL
