WITH oi AS (
  SELECT o.order_id, o.order_purchase_timestamp AS ts, i.price + i.freight_value AS v
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id)
SELECT year(ts)::INTEGER AS year, 'Q' || quarter(ts) AS quarter, count(DISTINCT order_id)::BIGINT AS orders,
  round(sum(v), 2)::DOUBLE AS total_revenue
FROM oi GROUP BY 1, 2 ORDER BY 1, 2
