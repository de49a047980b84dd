SELECT order_id, count(*)::BIGINT AS payment_count FROM order_payments
GROUP BY 1 HAVING count(*) > 1 ORDER BY payment_count DESC, order_id ASC NULLS LAST LIMIT 20
