WITH pay AS (
  SELECT order_id, string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type) AS payment_types,
    sum(payment_value)::DECIMAL(22,2) AS payment_total FROM order_payments GROUP BY 1)
SELECT o.order_id, o.order_purchase_timestamp::DATE AS purchase_date, c.customer_city AS city, c.customer_state AS state,
  pay.payment_types, pay.payment_total
FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id LEFT JOIN pay ON o.order_id = pay.order_id
