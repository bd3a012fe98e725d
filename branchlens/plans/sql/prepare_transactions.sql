SELECT * FROM prepared_transactions
