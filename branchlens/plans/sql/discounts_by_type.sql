, c AS (
  SELECT discount_name, count(*)::BIGINT AS recipients FROM prepared_discounts
  WHERE discount_name IS NOT NULL GROUP BY discount_name
)
SELECT discount_name, recipients, recipients::DOUBLE / sum(recipients) OVER () * 100 AS pct
FROM c
ORDER BY recipients DESC, discount_name
