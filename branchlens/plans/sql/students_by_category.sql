SELECT category, count(*)::BIGINT AS students
FROM prepared_students
WHERE category IS NOT NULL
GROUP BY category
ORDER BY students DESC, category
