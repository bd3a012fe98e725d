SELECT DISTINCT discount_name FROM prepared_discounts WHERE discount_name IS NOT NULL ORDER BY discount_name
