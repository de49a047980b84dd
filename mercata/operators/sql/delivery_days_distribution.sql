WITH d AS (
  SELECT *, (epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date))::BIGINT AS delay_s,
    (epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp))::BIGINT AS lead_s
  FROM shop_orders WHERE order_status = 'delivered')
SELECT CAST(trunc((lead_s) / 86400.0) AS BIGINT)::INTEGER AS delivery_days, count(DISTINCT order_id)::BIGINT AS order_count,
  (CASE WHEN ((SELECT count(DISTINCT order_id) FROM d)) = 0 THEN NULL ELSE ((20000 * ((count(DISTINCT order_id))::HUGEINT) + (((SELECT count(DISTINCT order_id) FROM d))::HUGEINT)) // (2 * (((SELECT count(DISTINCT order_id) FROM d))::HUGEINT)))::DOUBLE / 100 END) AS pct
FROM d WHERE order_delivered_customer_date IS NOT NULL AND lead_s IS NOT NULL GROUP BY 1 ORDER BY 1
