WITH oi AS (
  SELECT o.order_id, o.order_purchase_timestamp AS ts, i.price + i.freight_value AS v
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id)
SELECT date_trunc('month', ts)::DATE AS month, count(DISTINCT order_id)::BIGINT AS orders_count,
  round(sum(v), 2)::DOUBLE AS total_revenue
FROM oi GROUP BY 1 ORDER BY 1
