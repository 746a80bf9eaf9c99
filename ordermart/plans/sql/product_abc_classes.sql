SELECT product_id, earned::DOUBLE AS revenue, position, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN (so_far - earned) * 100 < total * 80 THEN 'A' WHEN (so_far - earned) * 100 < total * 95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS position, sum(earned) OVER ranking AS so_far, sum(earned) OVER () AS total
    FROM (SELECT product_id, round(sum(amount), 2) AS earned FROM delivered_facts GROUP BY ALL)
    WHERE product_id IS NOT NULL AND earned > 0
    WINDOW ranking AS (ORDER BY earned DESC, product_id)
)
