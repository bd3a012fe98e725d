, entries AS (
  SELECT 'enrollments' AS dataset, 'school' AS field, school AS value, source_file, row_no FROM enrollments
  UNION ALL SELECT 'enrollments', 'district', district, source_file, row_no FROM enrollments
  UNION ALL SELECT 'enrollments', 'village', village, source_file, row_no FROM enrollments
  UNION ALL SELECT 'discount_grants', 'discount_name', discount_name, source_file, row_no FROM discount_grants
  UNION ALL SELECT 'payments', 'payment_method', payment_method, source_file, row_no FROM payments
),
counts AS (
  SELECT dataset, field, value, regexp_replace(trim(value, ws.chars), '[' || ws.chars || ']+', ' ', 'g') AS tidy,
         count(DISTINCT row(source_file, row_no))::BIGINT AS sheet_rows
  FROM entries, ws WHERE trim(value, ws.chars) <> '' GROUP BY dataset, field, value, tidy
),
named AS (
  SELECT *, count(*) OVER (PARTITION BY dataset, field, lower(tidy)) AS spellings,
         first_value(tidy) OVER (PARTITION BY dataset, field, lower(tidy) ORDER BY sheet_rows DESC, value) AS proposed
  FROM counts
)
SELECT dataset, field, value, sheet_rows, proposed FROM named WHERE spellings > 1
