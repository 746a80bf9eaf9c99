WITH months AS (
    SELECT year(purchased_at)::INTEGER AS year, month(purchased_at)::INTEGER AS month,
        round(coalesce(sum(amount), 0), 2) AS earned
    FROM delivered_facts WHERE purchased_at IS NOT NULL GROUP BY ALL
)
SELECT m.year, m.month, m.earned::DOUBLE AS revenue,
    m.earned::DOUBLE / nullif(last_month.earned, 0)::DOUBLE AS ratio_to_previous_month,
    m.earned::DOUBLE / nullif(last_year.earned, 0)::DOUBLE AS ratio_to_previous_year,
    (sum(m.earned) OVER (PARTITION BY m.year ORDER BY m.month))::DOUBLE AS year_to_date
FROM months m
LEFT JOIN months last_month ON last_month.year * 12 + last_month.month = m.year * 12 + m.month - 1
LEFT JOIN months last_year ON last_year.year = m.year - 1 AND last_year.month = m.month
