WITH j AS (
  SELECT c.customer_unique_id, c.customer_id, o.order_id, i.price + i.freight_value AS v
  FROM customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
  LEFT JOIN order_items i ON o.order_id = i.order_id)
SELECT customer_unique_id, count(DISTINCT customer_id)::BIGINT AS customer_ids,
  count(DISTINCT order_id)::BIGINT AS total_orders, round(sum(v), 2)::DOUBLE AS lifetime_value
FROM j GROUP BY 1 HAVING count(DISTINCT order_id) > 0
ORDER BY total_orders DESC, customer_unique_id ASC LIMIT 20
