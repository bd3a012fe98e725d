, cubed AS (
  SELECT academic_year, branch, district, village, grouping(academic_year, branch, district, village)::BIGINT AS grouping_id,
         count(*)::BIGINT AS students, count_if(payment_status = 'Lunas')::BIGINT AS paid,
         count_if(payment_status = 'Angsuran')::BIGINT AS instalment, count(DISTINCT home)::BIGINT AS villages
  FROM (SELECT *, village AS home FROM prepared_students)
  GROUP BY CUBE (academic_year, branch, district, village)
)
SELECT academic_year, branch, district, village, grouping_id, students, paid, instalment,
       printf('%.1f', paid / students * 100)::DOUBLE AS pct_paid, printf('%.1f', instalment / students * 100)::DOUBLE AS pct_instalment, villages
FROM cubed
WHERE students > 0
  AND (grouping_id & 8 = 8 OR academic_year IS NOT NULL)
  AND (grouping_id & 4 = 4 OR branch IS NOT NULL)
  AND (grouping_id & 2 = 2 OR district IS NOT NULL)
  AND (grouping_id & 1 = 1 OR village IS NOT NULL)
