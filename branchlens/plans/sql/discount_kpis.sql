SELECT count(*)::BIGINT AS recipients,
       coalesce(sum(discount_amount), 0)::DOUBLE AS total_discount,
       coalesce(sum(discount_amount), 0)::DOUBLE / nullif(count(discount_amount), 0) AS avg_discount,
       count(DISTINCT discount_name)::BIGINT AS discount_types
FROM prepared_discounts
