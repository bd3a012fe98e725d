SELECT * FROM prepared_discounts
