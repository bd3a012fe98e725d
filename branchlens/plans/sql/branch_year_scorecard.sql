, pay AS (
  SELECT academic_year, branch, count(*)::BIGINT AS transactions, coalesce(sum(amount), 0)::DOUBLE AS revenue
  FROM prepared_transactions
  WHERE academic_year IS NOT NULL AND branch IS NOT NULL
  GROUP BY academic_year, branch
), enr AS (
  SELECT academic_year, branch, count(*)::BIGINT AS students,
         coalesce(sum(package_fee), 0)::DOUBLE AS package_value,
         coalesce(sum(total_paid), 0)::DOUBLE AS cash_in,
         abs(coalesce(sum(balance), 0)::DOUBLE) AS outstanding
  FROM prepared_students
  WHERE academic_year IS NOT NULL AND branch IS NOT NULL
  GROUP BY academic_year, branch
), disc AS (
  SELECT branch, coalesce(sum(discount_amount), 0)::DOUBLE AS discount_total
  FROM prepared_discounts WHERE branch IS NOT NULL GROUP BY branch
), keys AS (
  SELECT academic_year, branch FROM pay UNION SELECT academic_year, branch FROM enr
)
SELECT k.academic_year, k.branch,
       coalesce(p.transactions, 0)::BIGINT AS transactions,
       coalesce(p.revenue, 0)::DOUBLE AS revenue,
       coalesce(e.students, 0)::BIGINT AS students,
       coalesce(e.package_value, 0)::DOUBLE AS package_value,
       coalesce(e.cash_in, 0)::DOUBLE AS cash_in,
       coalesce(e.outstanding, 0)::DOUBLE AS outstanding,
       CASE WHEN coalesce(e.package_value, 0) > 0 THEN e.cash_in / e.package_value * 100 ELSE 0.0 END AS collection_pct,
       coalesce(d.discount_total, 0)::DOUBLE AS discount_total
FROM keys k
LEFT JOIN pay p ON p.academic_year = k.academic_year AND p.branch = k.branch
LEFT JOIN enr e ON e.academic_year = k.academic_year AND e.branch = k.branch
LEFT JOIN disc d ON d.branch = k.branch
