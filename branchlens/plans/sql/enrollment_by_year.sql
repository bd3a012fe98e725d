SELECT academic_year, count(*)::BIGINT AS students
FROM prepared_students
WHERE academic_year IS NOT NULL
GROUP BY academic_year
ORDER BY academic_year
