, k AS (
  SELECT academic_year, branch, count(*)::BIGINT AS students,
         coalesce(sum(package_fee), 0)::DOUBLE AS package_value,
         coalesce(sum(total_paid), 0)::DOUBLE AS cash_in,
         abs(coalesce(sum(balance), 0)::DOUBLE) AS outstanding
  FROM prepared_students
  WHERE academic_year IS NOT NULL AND branch IS NOT NULL
  GROUP BY academic_year, branch
), sc AS (
  SELECT academic_year, branch, school, count(*) AS n,
         row_number() OVER (PARTITION BY academic_year, branch ORDER BY count(*) DESC, school) AS rk
  FROM prepared_students
  WHERE academic_year IS NOT NULL AND branch IS NOT NULL AND school IS NOT NULL
  GROUP BY academic_year, branch, school
), st AS (
  SELECT academic_year, branch, string_agg('**' || school || '** (' || n || ' siswa)', ', ' ORDER BY rk) AS items
  FROM sc WHERE rk <= 3 GROUP BY academic_year, branch
), dc AS (
  SELECT academic_year, branch, district, count(*) AS n,
         row_number() OVER (PARTITION BY academic_year, branch ORDER BY count(*) DESC, district) AS rk
  FROM prepared_students
  WHERE academic_year IS NOT NULL AND branch IS NOT NULL AND district IS NOT NULL
  GROUP BY academic_year, branch, district
), dt AS (
  SELECT academic_year, branch, string_agg('**' || district || '** (' || n || ' siswa)', ', ' ORDER BY rk) AS items
  FROM dc WHERE rk <= 3 GROUP BY academic_year, branch
), s AS (
  SELECT k.*, coalesce(st.items, '') AS schools, coalesce(dt.items, '') AS districts,
         CASE WHEN k.package_value > 0 THEN k.cash_in / k.package_value * 100 ELSE 0.0 END AS collection_pct
  FROM k
  LEFT JOIN st ON st.academic_year = k.academic_year AND st.branch = k.branch
  LEFT JOIN dt ON dt.academic_year = k.academic_year AND dt.branch = k.branch
)
SELECT academic_year, branch, 1 AS position,
       '**Pertumbuhan & Volume:** Terdata **' || students || ' siswa** terdaftar pada filter aktif (**TA '
       || academic_year || '**, **Lokasi: ' || branch || '**).' AS text
FROM s
UNION ALL
SELECT academic_year, branch, 2,
       '**Kinerja Keuangan:** Dari total omset paket **Rp ' || replace(format('{:,.0f}', package_value), ',', '.')
       || '**, penerimaan tunai (Cash In) adalah **Rp ' || replace(format('{:,.0f}', cash_in), ',', '.')
       || ' (' || printf('%.1f', collection_pct) || '%)**, menyisakan piutang sebesar **Rp '
       || replace(format('{:,.0f}', outstanding), ',', '.') || '**.'
FROM s
UNION ALL
SELECT academic_year, branch, 3, '**Sekolah Prioritas:** 3 Sekolah penyumbang siswa terbanyak adalah ' || schools || '.'
FROM s
UNION ALL
SELECT academic_year, branch, 4, '**Basis Domisili Utama:** Konsentrasi pendaftar tertinggi berasal dari Kecamatan ' || districts || '.'
FROM s
