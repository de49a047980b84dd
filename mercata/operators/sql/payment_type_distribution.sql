SELECT payment_type, count(DISTINCT order_id)::BIGINT AS order_count,
  round(sum(payment_value), 2)::DOUBLE AS total_value, (CASE WHEN (count(payment_value)) = 0 THEN NULL ELSE sign(sum(payment_value)) * ((2 * ((abs(sum(payment_value)) * 100)::HUGEINT) + ((count(payment_value))::HUGEINT)) // (2 * ((count(payment_value))::HUGEINT)))::DOUBLE / 100 END) AS avg_value,
  (CASE WHEN ((SELECT count(DISTINCT order_id) FROM order_payments)) = 0 THEN NULL ELSE ((20000 * ((count(DISTINCT order_id))::HUGEINT) + (((SELECT count(DISTINCT order_id) FROM order_payments))::HUGEINT)) // (2 * (((SELECT count(DISTINCT order_id) FROM order_payments))::HUGEINT)))::DOUBLE / 100 END) AS pct_of_orders
FROM order_payments GROUP BY 1 ORDER BY order_count DESC, payment_type ASC NULLS LAST
