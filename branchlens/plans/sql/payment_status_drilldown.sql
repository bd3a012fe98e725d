SELECT branch, 'district' AS level, district AS area, payment_status, count(*)::BIGINT AS students
FROM prepared_students
WHERE branch IS NOT NULL AND district IS NOT NULL
GROUP BY branch, district, payment_status
