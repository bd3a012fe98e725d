, scope AS (
  SELECT (SELECT count(*) FROM prepared_transactions) > 0 AS trx,
         (SELECT count(*) FROM prepared_students) > 0 AS stu,
         (SELECT count(*) FROM prepared_discounts) > 0 AS dis
)
SELECT 'transactions' AS report, trx AS available FROM scope
UNION ALL SELECT 'students', stu FROM scope
UNION ALL SELECT 'schools_areas', stu FROM scope
UNION ALL SELECT 'discounts', dis FROM scope
UNION ALL SELECT 'year_comparison', stu FROM scope
UNION ALL SELECT 'payment_status', stu FROM scope
UNION ALL SELECT 'executive', stu FROM scope
