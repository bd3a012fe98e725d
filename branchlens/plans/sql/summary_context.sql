, scoped AS (
  SELECT branch, FALSE AS all_branches, school, district, package_fee, total_paid, balance
  FROM prepared_students WHERE branch IS NOT NULL
  UNION ALL
  SELECT NULL, TRUE, school, district, package_fee, total_paid, balance FROM prepared_students
), k AS (
  SELECT branch, all_branches, count(*)::BIGINT AS students,
         coalesce(sum(package_fee), 0)::DOUBLE AS package_value,
         coalesce(sum(total_paid), 0)::DOUBLE AS cash_in,
         abs(coalesce(sum(balance), 0)::DOUBLE) AS outstanding
  FROM scoped GROUP BY branch, all_branches
), sc AS (
  SELECT branch, all_branches, school, count(*) AS n,
         row_number() OVER (PARTITION BY branch, all_branches ORDER BY count(*) DESC, school) AS rk
  FROM scoped WHERE school IS NOT NULL GROUP BY branch, all_branches, school
), st AS (
  SELECT branch, all_branches, string_agg(school || ' (' || n || ')', ', ' ORDER BY rk) AS items
  FROM sc WHERE rk <= 5 GROUP BY branch, all_branches
), dc AS (
  SELECT branch, all_branches, district, count(*) AS n,
         row_number() OVER (PARTITION BY branch, all_branches ORDER BY count(*) DESC, district) AS rk
  FROM scoped WHERE district IS NOT NULL GROUP BY branch, all_branches, district
), dt AS (
  SELECT branch, all_branches, string_agg(district || ' (' || n || ')', ', ' ORDER BY rk) AS items
  FROM dc WHERE rk <= 5 GROUP BY branch, all_branches
)
SELECT k.branch,
       chr(10) || '- Filter Terpilih: Semua TA, ' || coalesce('Lokasi: ' || k.branch, 'Semua Lokasi Belajar') || ', '
       || chr(10) || '- Total Siswa: ' || k.students || ' Siswa'
       || chr(10) || '- Total Nilai Paket Bimbingan: Rp ' || format('{:,.0f}', k.package_value)
       || chr(10) || '- Total Realisasi Pembayaran (Cash In): Rp ' || format('{:,.0f}', k.cash_in)
       || chr(10) || '- Rasio Pelunasan: '
       || printf('%.1f', CASE WHEN k.package_value > 0 THEN k.cash_in / k.package_value * 100 ELSE 0.0 END) || '%'
       || chr(10) || '- Sisa Tagihan Piutang: Rp ' || format('{:,.0f}', k.outstanding)
       || chr(10) || '- Top Asal Sekolah: ' || coalesce(st.items, '')
       || chr(10) || '- Top Domisili Kecamatan: ' || coalesce(dt.items, '') AS context
FROM k
LEFT JOIN st ON st.branch IS NOT DISTINCT FROM k.branch AND st.all_branches = k.all_branches
LEFT JOIN dt ON dt.branch IS NOT DISTINCT FROM k.branch AND dt.all_branches = k.all_branches
