, entries AS (
  SELECT 'payments' AS dataset, 'branch_code' AS field, branch_code AS value, source_file, row_no
  FROM prepared_transactions WHERE branch IS NULL OR branch NOT IN ('NF Halim', 'NF Condet', 'NF Tebet')
  UNION ALL SELECT 'payments', 'form_fee', form_fee, source_file, row_no FROM prepared_transactions WHERE category = 'Lainnya'
  UNION ALL SELECT 'enrollments', 'branch_code', branch_code, source_file, row_no
  FROM prepared_students WHERE branch IS NULL OR branch NOT IN ('NF Halim', 'NF Condet', 'NF Tebet')
  UNION ALL SELECT 'enrollments', 'form_fee', form_fee, source_file, row_no FROM prepared_students WHERE category = 'Lainnya'
  UNION ALL SELECT 'enrollments', 'grade_code', grade_code, source_file, row_no FROM prepared_students
  WHERE grade IS NULL OR grade NOT IN ('4 SD', '5 SD', '6 SD', '7 SMP', '8 SMP', '9 SMP', '10 SMA', '11 SMA', '12 SMA', 'RONIN')
  UNION ALL SELECT 'discount_grants', 'branch_code', branch_code, source_file, row_no
  FROM prepared_discounts WHERE branch IS NULL OR branch NOT IN ('NF Halim', 'NF Condet', 'NF Tebet')
)
SELECT dataset, field, value, count(DISTINCT row(source_file, row_no))::BIGINT AS sheet_rows, count(DISTINCT source_file)::BIGINT AS files
FROM entries GROUP BY dataset, field, value
