, c AS (
  SELECT academic_year, branch, district, village,
         grouping(academic_year, branch, district, village) AS gid
  FROM prepared_students
  GROUP BY CUBE (academic_year, branch, district, village)
)
SELECT academic_year, branch, district, village,
       coalesce('TA ' || academic_year, 'Semua TA') AS year_label,
       coalesce('Lokasi: ' || branch, 'Semua Lokasi Belajar') AS branch_label,
       coalesce(' | ' || district, '') || coalesce(' (' || village || ')', '') AS area_label,
       '' AS discount_label
FROM c
WHERE (gid & 8 = 8 OR academic_year IS NOT NULL)
  AND (gid & 4 = 4 OR branch IS NOT NULL)
  AND (gid & 2 = 2 OR district IS NOT NULL)
  AND (gid & 1 = 1 OR village IS NOT NULL)
