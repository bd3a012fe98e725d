, k AS (
  SELECT count(*)::BIGINT AS transactions,
         coalesce(sum(amount), 0)::DOUBLE AS revenue,
         coalesce(sum(amount), 0)::DOUBLE / nullif(count(amount), 0) AS avg_amount
  FROM prepared_transactions
)
SELECT 'Total Transaksi' AS card, format('{:,}', transactions) || ' Transaksi' AS value FROM k
UNION ALL SELECT 'Total Pendapatan', 'Rp ' || replace(format('{:,.0f}', revenue), ',', '.') FROM k
UNION ALL SELECT 'Rata-rata Transaksi', CASE WHEN avg_amount IS NOT NULL THEN 'Rp ' || replace(format('{:,.0f}', avg_amount), ',', '.') END FROM k
UNION ALL SELECT 'TA Terpilih', 'Semua Tahun Ajaran' FROM k
