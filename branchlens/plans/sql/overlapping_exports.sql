, held AS (
  SELECT DISTINCT 'enrollments' AS dataset, source_file AS file, reg_no AS item FROM enrollments WHERE reg_no IS NOT NULL
  UNION ALL SELECT DISTINCT 'payments', source_file, receipt_no FROM payments WHERE receipt_no IS NOT NULL
),
sizes AS (SELECT dataset, file, count(*)::BIGINT AS items FROM held GROUP BY dataset, file),
shared AS (
  SELECT a.dataset, a.file AS file_a, b.file AS file_b, count(*)::BIGINT AS shared
  FROM held a JOIN held b ON a.dataset = b.dataset AND a.item = b.item AND a.file < b.file GROUP BY a.dataset, a.file, b.file
)
SELECT s.dataset, file_a, file_b, a.items AS items_a, b.items AS items_b, shared, shared / least(a.items, b.items) * 100.0 AS overlap_pct
FROM shared s JOIN sizes a ON s.dataset = a.dataset AND file_a = a.file JOIN sizes b ON s.dataset = b.dataset AND file_b = b.file
