SELECT branch, coalesce(sum(discount_amount), 0)::DOUBLE AS total_discount
FROM prepared_discounts
WHERE branch IS NOT NULL
GROUP BY branch
ORDER BY branch
