SELECT reg_no, source_file, row_no, exported_at, student_no, branch_code, year_code, form_fee, grade_code,
       school, district, village, package_fee, total_paid, balance
FROM enrollments
WHERE reg_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reg_no ORDER BY exported_at DESC, source_file DESC, row_no DESC) = 1
