SELECT paid_at, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM prepared_transactions
WHERE paid_at IS NOT NULL
GROUP BY paid_at
ORDER BY paid_at
