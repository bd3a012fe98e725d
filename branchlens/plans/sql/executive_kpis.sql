, k AS (
  SELECT count(*)::BIGINT AS students,
         coalesce(sum(package_fee), 0)::DOUBLE AS package_value,
         coalesce(sum(total_paid), 0)::DOUBLE AS cash_in,
         abs(coalesce(sum(balance), 0)::DOUBLE) AS outstanding
  FROM prepared_students
)
SELECT *, CASE WHEN package_value > 0 THEN cash_in / package_value * 100 ELSE 0.0 END AS collection_pct FROM k
