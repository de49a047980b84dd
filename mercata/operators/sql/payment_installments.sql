SELECT payment_installments AS installments, count(DISTINCT order_id)::BIGINT AS order_count,
  round(sum(payment_value), 2)::DOUBLE AS total_value, (CASE WHEN (count(payment_value)) = 0 THEN NULL ELSE sign(sum(payment_value)) * ((2 * ((abs(sum(payment_value)) * 100)::HUGEINT) + ((count(payment_value))::HUGEINT)) // (2 * ((count(payment_value))::HUGEINT)))::DOUBLE / 100 END) AS avg_value
FROM order_payments GROUP BY 1 ORDER BY 1 NULLS LAST
