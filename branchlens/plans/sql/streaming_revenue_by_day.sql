SELECT branch, CAST(paid_at AS DATE) AS paid_date, count(*)::BIGINT AS transactions,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM prepared_transactions
WHERE branch IS NOT NULL AND paid_at IS NOT NULL
GROUP BY branch, CAST(paid_at AS DATE)
