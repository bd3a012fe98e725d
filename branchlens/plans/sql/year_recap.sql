SELECT academic_year,
       count(student_no)::BIGINT AS students,
       coalesce(sum(package_fee), 0)::DOUBLE AS package_value,
       coalesce(sum(total_paid), 0)::DOUBLE AS cash_in,
       coalesce(sum(balance), 0)::DOUBLE AS balance,
       coalesce(sum(package_fee), 0)::DOUBLE / nullif(count(package_fee), 0) AS avg_package
FROM prepared_students
WHERE academic_year IS NOT NULL
GROUP BY academic_year
ORDER BY academic_year
