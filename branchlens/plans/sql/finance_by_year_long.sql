, f AS (
  SELECT academic_year,
         coalesce(sum(package_fee), 0)::DOUBLE AS package_value,
         coalesce(sum(total_paid), 0)::DOUBLE AS cash_in
  FROM prepared_students
  WHERE academic_year IS NOT NULL
  GROUP BY academic_year
)
SELECT academic_year, 'Nilai Paket Bimbingan' AS measure, package_value AS amount FROM f
UNION ALL
SELECT academic_year, 'Total Cash In', cash_in FROM f
