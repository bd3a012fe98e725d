, latest AS (
  SELECT *, row_number() OVER (PARTITION BY reg_no ORDER BY exported_at DESC, source_file DESC, row_no DESC) AS place
  FROM prepared_students WHERE reg_no IS NOT NULL
),
granted AS (
  SELECT reg_no, sum(discount_amount) AS total
  FROM (SELECT DISTINCT source_file, row_no, reg_no, discount_amount FROM discount_grants) GROUP BY reg_no
),
paid AS (SELECT reg_no, max(paid_at) AS last_paid_at FROM payments WHERE amount > 0 GROUP BY reg_no)
SELECT l.reg_no, academic_year, branch, grade, package_fee, total_paid,
       coalesce(total, 0)::DECIMAL(28,2) AS discounts, (-balance)::DECIMAL(18,2) AS owed, last_paid_at
FROM latest l LEFT JOIN granted g ON l.reg_no = g.reg_no LEFT JOIN paid p ON l.reg_no = p.reg_no
WHERE place = 1 AND balance < 0
