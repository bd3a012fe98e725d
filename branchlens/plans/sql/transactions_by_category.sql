SELECT category, count(*)::BIGINT AS transactions
FROM prepared_transactions
WHERE category IS NOT NULL
GROUP BY category
ORDER BY transactions DESC, category
