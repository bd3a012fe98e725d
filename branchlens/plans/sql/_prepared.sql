-- Cleaning shared by every report: white space is every character Python's
-- str.isspace accepts; branch codes 168, 192, 219 name the three branches.
ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
),
trx_fee AS (
  SELECT p.*, CASE trim(p.branch_code, ws.chars) WHEN '168' THEN 'NF Halim' WHEN '192' THEN 'NF Condet'
           WHEN '219' THEN 'NF Tebet' ELSE trim(p.branch_code, ws.chars) END AS branch,
         trim(p.year_code, ws.chars) AS academic_year,
         CASE WHEN regexp_full_match(trim(form_fee, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(form_fee, ws.chars) AS DOUBLE) END AS fee_num
  FROM payments p, ws
),
prepared_transactions AS (
  SELECT * EXCLUDE (fee_num),
         CASE WHEN fee_num IS NULL OR NOT isfinite(fee_num) THEN 'Lainnya'
           WHEN fee_num = 50000 THEN 'Siswa Lama (Rp50k)'
           WHEN fee_num = 300000 THEN 'Siswa Baru (Rp300k)'
           WHEN fee_num = 200000 THEN 'Siswa NFIC (Rp200k)'
           WHEN fee_num = 0 THEN 'Lainnya / Gratis (Rp0)'
           ELSE 'Lainnya (Rp' || format('{:,}', TRY_CAST(trunc(fee_num) AS HUGEINT)) || ')' END AS category
  FROM trx_fee
),
stu_fee AS (
  SELECT e.*, CASE trim(e.branch_code, ws.chars) WHEN '168' THEN 'NF Halim' WHEN '192' THEN 'NF Condet'
           WHEN '219' THEN 'NF Tebet' ELSE trim(e.branch_code, ws.chars) END AS branch,
         trim(e.year_code, ws.chars) AS academic_year,
         CASE WHEN regexp_full_match(trim(form_fee, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(form_fee, ws.chars) AS DOUBLE) END AS fee_num,
         upper(trim(e.grade_code, ws.chars)) AS grade_key
  FROM enrollments e, ws
),
prepared_students AS (
  SELECT * EXCLUDE (fee_num, grade_key),
         CASE WHEN fee_num IS NULL OR NOT isfinite(fee_num) THEN 'Lainnya'
           WHEN fee_num = 50000 THEN 'Siswa Lama (Rp50k)'
           WHEN fee_num = 300000 THEN 'Siswa Baru (Rp300k)'
           WHEN fee_num = 200000 THEN 'Siswa NFIC (Rp200k)'
           WHEN fee_num = 0 THEN 'Lainnya / Gratis (Rp0)'
           ELSE 'Lainnya (Rp' || format('{:,}', TRY_CAST(trunc(fee_num) AS HUGEINT)) || ')' END AS category,
         CASE grade_key WHEN 'F' THEN '4 SD' WHEN 'G' THEN '5 SD' WHEN 'H' THEN '6 SD'
           WHEN 'I' THEN '7 SMP' WHEN 'J' THEN '8 SMP' WHEN 'K' THEN '9 SMP'
           WHEN 'L' THEN '10 SMA' WHEN 'M' THEN '11 SMA' WHEN 'N' THEN '12 SMA'
           WHEN 'O' THEN 'RONIN' ELSE grade_key END AS grade,
         CASE WHEN balance >= 0 THEN 'Lunas' ELSE 'Angsuran' END AS payment_status
  FROM stu_fee
),
prepared_discounts AS (
  SELECT d.*, CASE trim(d.branch_code, ws.chars) WHEN '168' THEN 'NF Halim' WHEN '192' THEN 'NF Condet'
           WHEN '219' THEN 'NF Tebet' ELSE trim(d.branch_code, ws.chars) END AS branch
  FROM discount_grants d, ws
)
