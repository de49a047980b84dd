SELECT order_status, count(DISTINCT order_id)::BIGINT AS orders,
  (CASE WHEN ((SELECT count(DISTINCT order_id) FROM shop_orders)) = 0 THEN NULL ELSE ((20000 * ((count(DISTINCT order_id))::HUGEINT) + (((SELECT count(DISTINCT order_id) FROM shop_orders))::HUGEINT)) // (2 * (((SELECT count(DISTINCT order_id) FROM shop_orders))::HUGEINT)))::DOUBLE / 100 END) AS share_pct
FROM shop_orders GROUP BY 1 ORDER BY orders DESC, order_status ASC NULLS LAST
