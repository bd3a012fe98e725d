SELECT DISTINCT academic_year
FROM (SELECT academic_year FROM prepared_transactions UNION ALL SELECT academic_year FROM prepared_students)
WHERE academic_year IS NOT NULL
ORDER BY academic_year
