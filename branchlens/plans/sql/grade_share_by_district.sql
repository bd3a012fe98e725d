, c AS (
  SELECT district, grade, count(*)::BIGINT AS students
  FROM prepared_students
  WHERE district IS NOT NULL AND grade IS NOT NULL
  GROUP BY district, grade
), p AS (
  SELECT *, round_even(students::DOUBLE / sum(students) OVER (PARTITION BY district) * 100 * 10, 0) / 10 AS pct FROM c
)
SELECT district, grade, students, pct, students || ' (' || printf('%.1f', pct) || '%)' AS label FROM p
