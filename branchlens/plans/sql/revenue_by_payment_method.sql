, m AS (
  SELECT payment_method, coalesce(sum(amount), 0)::DOUBLE AS revenue
  FROM prepared_transactions
  WHERE payment_method IS NOT NULL
  GROUP BY payment_method
)
SELECT payment_method, revenue, revenue / nullif(sum(revenue) OVER (), 0) * 100 AS pct FROM m
