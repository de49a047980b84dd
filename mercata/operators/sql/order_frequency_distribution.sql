WITH p AS (
  SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS order_count
  FROM customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id GROUP BY 1)
SELECT order_count::BIGINT AS order_count, count(*)::BIGINT AS num_customers FROM p GROUP BY 1 ORDER BY 1 DESC
