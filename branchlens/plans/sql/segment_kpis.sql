, c AS (
  SELECT academic_year, branch, district, village,
         grouping(academic_year, branch, district, village)::BIGINT AS grouping_id,
         count(*)::BIGINT AS students,
         coalesce(sum(package_fee), 0)::DOUBLE AS package_value,
         coalesce(sum(total_paid), 0)::DOUBLE AS cash_in,
         abs(coalesce(sum(balance), 0)::DOUBLE) AS outstanding
  FROM prepared_students
  GROUP BY CUBE (academic_year, branch, district, village)
)
SELECT *, CASE WHEN package_value > 0 THEN cash_in / package_value * 100 ELSE 0.0 END AS collection_pct
FROM c
WHERE (grouping_id & 8 = 8 OR academic_year IS NOT NULL)
  AND (grouping_id & 4 = 4 OR branch IS NOT NULL)
  AND (grouping_id & 2 = 2 OR district IS NOT NULL)
  AND (grouping_id & 1 = 1 OR village IS NOT NULL)
