, k AS (
  SELECT coalesce(sum(package_fee), 0)::DOUBLE AS package_value,
         coalesce(sum(total_paid), 0)::DOUBLE AS cash_in
  FROM prepared_students
), r AS (
  SELECT *, CASE WHEN package_value > 0 THEN cash_in / package_value * 100 ELSE 0.0 END AS collection_pct FROM k
)
SELECT 'Target Paket Bimbingan' AS card, 'Rp ' || replace(format('{:,.0f}', package_value), ',', '.') AS value FROM r
UNION ALL SELECT 'Realisasi Cash In', 'Rp ' || replace(format('{:,.0f}', cash_in), ',', '.') FROM r
UNION ALL SELECT 'Rasio Pelunasan', printf('%.1f', collection_pct) || '%' FROM r
