WITH a AS (
  SELECT c.customer_city AS city, c.customer_state AS state, count(DISTINCT o.order_id) AS delivered_orders,
    count(DISTINCT CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN o.order_id END) AS late_orders
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL GROUP BY 1, 2)
SELECT city, state, delivered_orders::BIGINT AS delivered_orders, late_orders::BIGINT AS late_orders,
  (CASE WHEN (delivered_orders) = 0 THEN NULL ELSE ((20000 * ((late_orders)::HUGEINT) + ((delivered_orders)::HUGEINT)) // (2 * ((delivered_orders)::HUGEINT)))::DOUBLE / 100 END) AS late_rate_pct
FROM a ORDER BY late_orders DESC, city ASC, state ASC LIMIT 10
