WITH j AS (
  SELECT o.order_status, coalesce(i.price + i.freight_value, 0) AS v
  FROM shop_orders o LEFT JOIN order_items i ON o.order_id = i.order_id)
SELECT order_status, count(*)::BIGINT AS order_count,
  (CASE WHEN ((SELECT count(*) FROM shop_orders)) = 0 THEN NULL ELSE ((20000 * ((count(*))::HUGEINT) + (((SELECT count(*) FROM shop_orders))::HUGEINT)) // (2 * (((SELECT count(*) FROM shop_orders))::HUGEINT)))::DOUBLE / 100 END) AS pct_of_total, round(sum(v), 2)::DOUBLE AS total_value
FROM j GROUP BY 1 ORDER BY order_count DESC, order_status ASC NULLS LAST
