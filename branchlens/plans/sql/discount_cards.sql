, k AS (
  SELECT count(*)::BIGINT AS recipients,
         coalesce(sum(discount_amount), 0)::DOUBLE AS total_discount,
         coalesce(sum(discount_amount), 0)::DOUBLE / nullif(count(discount_amount), 0) AS avg_discount,
         count(DISTINCT discount_name)::BIGINT AS discount_types
  FROM prepared_discounts
)
SELECT 'Penerima Diskon' AS card, recipients || ' Siswa' AS value FROM k
UNION ALL SELECT 'Total Nominal Diskon', 'Rp ' || replace(format('{:,.0f}', total_discount), ',', '.') FROM k
UNION ALL SELECT 'Rata-rata Diskon', CASE WHEN avg_discount IS NOT NULL THEN 'Rp ' || replace(format('{:,.0f}', avg_discount), ',', '.') END FROM k
UNION ALL SELECT 'Jenis Diskon', discount_types || ' Kategori' FROM k
