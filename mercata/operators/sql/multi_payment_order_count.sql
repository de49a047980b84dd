SELECT count(*)::BIGINT AS orders_with_multiple_payments FROM
(SELECT order_id FROM order_payments GROUP BY 1 HAVING count(*) > 1)
