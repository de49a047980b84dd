WITH oi AS (
  SELECT o.order_id, o.order_purchase_timestamp AS ts, i.price + i.freight_value AS v
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id)
SELECT month(ts)::INTEGER AS month, count(DISTINCT order_id)::BIGINT AS orders,
  round(sum(v), 2)::DOUBLE AS total_revenue, (CASE WHEN (count(v)) = 0 THEN NULL ELSE sign(sum(v)) * ((2 * ((abs(sum(v)) * 100)::HUGEINT) + ((count(v))::HUGEINT)) // (2 * ((count(v))::HUGEINT)))::DOUBLE / 100 END) AS avg_order_value
FROM oi GROUP BY 1 ORDER BY 1
