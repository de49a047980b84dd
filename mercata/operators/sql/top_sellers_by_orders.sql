SELECT s.seller_id, s.seller_city, s.seller_state, count(DISTINCT i.order_id)::BIGINT AS total_orders,
  round(sum(i.price + i.freight_value), 2)::DOUBLE AS total_revenue
FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id
GROUP BY 1, 2, 3 ORDER BY total_orders DESC, s.seller_id ASC LIMIT 10
