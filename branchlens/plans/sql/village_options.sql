SELECT DISTINCT village FROM prepared_students WHERE village IS NOT NULL ORDER BY village
