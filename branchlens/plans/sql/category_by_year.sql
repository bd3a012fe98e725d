SELECT academic_year, category, count(*)::BIGINT AS students
FROM prepared_students
WHERE academic_year IS NOT NULL AND category IS NOT NULL
GROUP BY academic_year, category
ORDER BY academic_year, category
