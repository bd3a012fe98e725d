SELECT count(*)::BIGINT AS transactions,
       coalesce(sum(amount), 0)::DOUBLE AS revenue,
       coalesce(sum(amount), 0)::DOUBLE / nullif(count(amount), 0) AS avg_amount
FROM prepared_transactions
