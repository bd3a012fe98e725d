, c AS (
  SELECT village, grade, count(*)::BIGINT AS students
  FROM prepared_students
  WHERE village IS NOT NULL AND grade IS NOT NULL
  GROUP BY village, grade
), p AS (
  SELECT *, round_even(students::DOUBLE / sum(students) OVER (PARTITION BY village) * 100 * 10, 0) / 10 AS pct FROM c
)
SELECT village, grade, students, pct, students || ' (' || printf('%.1f', pct) || '%)' AS label FROM p
