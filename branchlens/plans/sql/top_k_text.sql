, c AS (
  SELECT branch, school, count(*)::BIGINT AS n FROM prepared_students WHERE branch IS NOT NULL GROUP BY branch, school
), r AS (
  SELECT *, row_number() OVER (PARTITION BY branch ORDER BY n DESC, school) AS rk FROM c WHERE school IS NOT NULL
)
SELECT b.branch,
       coalesce(string_agg('**' || r.school || '** (' || r.n || ' siswa)', ', ' ORDER BY r.rk) FILTER (WHERE r.rk <= 3), '') AS text
FROM (SELECT DISTINCT branch FROM c) b LEFT JOIN r ON r.branch = b.branch
GROUP BY b.branch
