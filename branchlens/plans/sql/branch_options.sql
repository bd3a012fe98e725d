SELECT DISTINCT branch
FROM (SELECT branch FROM prepared_transactions UNION ALL SELECT branch FROM prepared_students
      UNION ALL SELECT branch FROM prepared_discounts)
WHERE branch IS NOT NULL
ORDER BY branch
