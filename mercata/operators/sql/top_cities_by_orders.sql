SELECT c.customer_city AS city, c.customer_state AS state, count(DISTINCT o.order_id)::BIGINT AS total_orders,
  round(sum(i.price + i.freight_value), 2)::DOUBLE AS total_revenue
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id JOIN order_items i ON o.order_id = i.order_id
GROUP BY 1, 2 ORDER BY total_orders DESC, city ASC, state ASC LIMIT 10
