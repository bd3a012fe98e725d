SELECT academic_year, branch, district,
       count_if(payment_status = 'Lunas')::BIGINT AS paid,
       count_if(payment_status = 'Angsuran')::BIGINT AS instalment,
       count(*)::BIGINT AS students,
       round_even(count_if(payment_status = 'Lunas')::DOUBLE / count(*) * 100 * 10, 0) / 10 AS pct_paid,
       round_even(count_if(payment_status = 'Angsuran')::DOUBLE / count(*) * 100 * 10, 0) / 10 AS pct_instalment
FROM prepared_students
WHERE academic_year IS NOT NULL AND branch IS NOT NULL AND district IS NOT NULL
GROUP BY academic_year, branch, district
