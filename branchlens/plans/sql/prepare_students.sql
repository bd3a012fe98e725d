SELECT * FROM prepared_students
