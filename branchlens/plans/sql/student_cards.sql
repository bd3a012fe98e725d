, k AS (
  SELECT count(*)::BIGINT AS students,
         coalesce(sum(package_fee), 0)::DOUBLE AS package_value,
         coalesce(sum(total_paid), 0)::DOUBLE AS cash_in,
         abs(coalesce(sum(balance), 0)::DOUBLE) AS outstanding
  FROM prepared_students
)
SELECT 'Total Siswa' AS card, students || ' Siswa' AS value FROM k
UNION ALL SELECT 'Nilai Paket', 'Rp ' || replace(format('{:,.0f}', package_value), ',', '.') FROM k
UNION ALL SELECT 'Total Bayar (Cash In)', 'Rp ' || replace(format('{:,.0f}', cash_in), ',', '.') FROM k
UNION ALL SELECT 'Sisa Tagihan', 'Rp ' || replace(format('{:,.0f}', outstanding), ',', '.') FROM k
