, k AS (
  SELECT count(*)::BIGINT AS students,
         count_if(payment_status = 'Lunas')::BIGINT AS paid,
         count_if(payment_status = 'Angsuran')::BIGINT AS instalment,
         count(DISTINCT village)::BIGINT AS villages
  FROM prepared_students
)
SELECT 'Total Siswa Terfilter' AS card, students || ' Siswa' AS value FROM k
UNION ALL
SELECT 'Siswa Lunas', paid || ' Siswa (' || CASE WHEN students > 0 THEN printf('%.1f', paid::DOUBLE / students * 100) ELSE '0' END || '%)' FROM k
UNION ALL
SELECT 'Siswa Angsuran', instalment || ' Siswa (' || CASE WHEN students > 0 THEN printf('%.1f', instalment::DOUBLE / students * 100) ELSE '0' END || '%)' FROM k
UNION ALL
SELECT 'Jumlah Domisili', villages || ' Kelurahan' FROM k
