, c AS (SELECT school, count(*)::BIGINT AS students FROM prepared_students WHERE school IS NOT NULL GROUP BY school)
SELECT school, students, row_number() OVER (ORDER BY students DESC, school)::BIGINT AS rank
FROM c
QUALIFY rank <= 10
ORDER BY rank
