SELECT count(*) AS item_rows, count(amount) AS rows_with_amount,
    round(coalesce(sum(amount), 0), 2)::DOUBLE AS total_revenue,
    sign(sum(amount)) * (floor(abs(sum(amount)) * 1000)::HUGEINT // count(amount) + 5) // 10 / 100 AS avg_item_value
FROM cleaned_items
