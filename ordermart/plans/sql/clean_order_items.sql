SELECT * EXCLUDE (amount) FROM cleaned_items
