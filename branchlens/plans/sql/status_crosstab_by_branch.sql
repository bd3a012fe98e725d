SELECT branch,
       count_if(payment_status = 'Lunas')::BIGINT AS paid,
       count_if(payment_status = 'Angsuran')::BIGINT AS instalment
FROM prepared_students
WHERE branch IS NOT NULL
GROUP BY branch
