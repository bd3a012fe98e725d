SELECT school, branch, count(*)::BIGINT AS students
FROM prepared_students
WHERE school IS NOT NULL AND branch IS NOT NULL
GROUP BY school, branch
ORDER BY students DESC, school, branch
