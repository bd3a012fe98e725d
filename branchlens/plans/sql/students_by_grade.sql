SELECT grade, count(*)::BIGINT AS students
FROM prepared_students
WHERE grade IS NOT NULL
GROUP BY grade
ORDER BY students DESC, grade
