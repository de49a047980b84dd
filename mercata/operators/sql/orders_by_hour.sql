SELECT hour(order_purchase_timestamp)::INTEGER AS hour_of_day,
  count(DISTINCT order_id)::BIGINT AS orders_count,
  (CASE WHEN ((SELECT count(DISTINCT order_id) FROM shop_orders)) = 0 THEN NULL ELSE ((20000 * ((count(DISTINCT order_id))::HUGEINT) + (((SELECT count(DISTINCT order_id) FROM shop_orders))::HUGEINT)) // (2 * (((SELECT count(DISTINCT order_id) FROM shop_orders))::HUGEINT)))::DOUBLE / 100 END) AS pct_of_total
FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1
