SELECT DISTINCT district FROM prepared_students WHERE district IS NOT NULL ORDER BY district
