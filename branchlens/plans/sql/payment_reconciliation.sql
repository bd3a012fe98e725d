, lines AS (
  SELECT DISTINCT source_file, row_no, reg_no, amount FROM payments WHERE reg_no IS NOT NULL
),
received AS (
  SELECT reg_no, count(*) AS payments, sum(amount) AS received FROM lines GROUP BY reg_no
),
latest AS (
  SELECT reg_no, arg_max(row(total_paid), row(exported_at, source_file, row_no)) AS newest
  FROM enrollments WHERE reg_no IS NOT NULL GROUP BY reg_no
),
joined AS (
  SELECT coalesce(r.reg_no, l.reg_no) AS reg_no, coalesce(r.payments, 0)::BIGINT AS payments,
         coalesce(r.received, 0)::DECIMAL(28,2) AS received, l.reg_no IS NOT NULL AS student_found,
         newest[1]::DECIMAL(28,2) AS stated
  FROM received r FULL JOIN latest l ON r.reg_no = l.reg_no
)
SELECT *, (received - stated)::DECIMAL(28,2) AS difference FROM joined
