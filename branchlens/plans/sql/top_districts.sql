, c AS (SELECT district, count(*)::BIGINT AS students FROM prepared_students WHERE district IS NOT NULL GROUP BY district)
SELECT district, students, row_number() OVER (ORDER BY students DESC, district)::BIGINT AS rank
FROM c
QUALIFY rank <= 3
ORDER BY rank
