, months AS (SELECT DISTINCT date_trunc('month', exported_at)::DATE AS month FROM enrollments),
standing AS (
  SELECT m.month, s.*, row_number() OVER (PARTITION BY m.month, reg_no ORDER BY exported_at DESC, source_file DESC, row_no DESC) AS place
  FROM months m JOIN prepared_students s ON date_trunc('month', s.exported_at) <= m.month
  WHERE reg_no IS NOT NULL
),
sums AS (
  SELECT month, academic_year, branch, count(*)::BIGINT AS students,
         coalesce(sum(package_fee), 0)::DOUBLE AS package_value,
         coalesce(sum(total_paid), 0)::DOUBLE AS cash_in,
         abs(coalesce(sum(balance), 0)::DOUBLE) AS outstanding
  FROM standing WHERE place = 1 AND academic_year IS NOT NULL AND branch IS NOT NULL
  GROUP BY month, academic_year, branch
)
SELECT *, CASE WHEN package_value > 0 THEN cash_in / package_value * 100 ELSE 0.0 END AS collection_pct FROM sums
