, k AS (
  SELECT count(*)::BIGINT AS students,
         count_if(payment_status = 'Lunas')::BIGINT AS paid,
         count_if(payment_status = 'Angsuran')::BIGINT AS instalment,
         count(DISTINCT village)::BIGINT AS villages
  FROM prepared_students
)
SELECT students, paid, instalment,
       CASE WHEN students > 0 THEN CAST(printf('%.1f', paid::DOUBLE / students * 100) AS DOUBLE) ELSE 0.0 END AS pct_paid,
       CASE WHEN students > 0 THEN CAST(printf('%.1f', instalment::DOUBLE / students * 100) AS DOUBLE) ELSE 0.0 END AS pct_instalment,
       villages
FROM k
