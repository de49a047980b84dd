WITH pay AS (SELECT order_id, sum(payment_value) AS sales FROM order_payments GROUP BY 1),
f AS (
  SELECT o.*, pay.sales, c.customer_unique_id, (epoch(o.order_delivered_customer_date) - epoch(o.order_estimated_delivery_date))::BIGINT AS delay
  FROM shop_orders o LEFT JOIN pay ON o.order_id = pay.order_id LEFT JOIN customers c ON o.customer_id = c.customer_id)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, count(DISTINCT order_id)::BIGINT AS orders,
  (CASE WHEN (count(DISTINCT order_id)) = 0 THEN NULL ELSE ((20000 * ((count(DISTINCT CASE WHEN order_status = 'delivered' THEN order_id END))::HUGEINT) + ((count(DISTINCT order_id))::HUGEINT)) // (2 * ((count(DISTINCT order_id))::HUGEINT)))::DOUBLE / 100 END) AS delivered_pct,
  (CASE WHEN (count(DISTINCT CASE WHEN order_status = 'delivered' THEN order_id END)) = 0 THEN NULL ELSE ((20000 * ((count(DISTINCT CASE WHEN order_status = 'delivered' AND order_delivered_customer_date <= order_estimated_delivery_date THEN order_id END))::HUGEINT) + ((count(DISTINCT CASE WHEN order_status = 'delivered' THEN order_id END))::HUGEINT)) // (2 * ((count(DISTINCT CASE WHEN order_status = 'delivered' THEN order_id END))::HUGEINT)))::DOUBLE / 100 END) AS on_time_pct,
  (CASE WHEN (count(delay)) = 0 THEN NULL ELSE sign(sum(delay)) * ((200 * ((abs(sum(delay)))::HUGEINT) + 86400 * ((count(delay))::HUGEINT)) // (2 * 86400 * ((count(delay))::HUGEINT)))::DOUBLE / 100 END) AS avg_delivery_delay,
  (CASE WHEN (count(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN delay END)) = 0 THEN NULL ELSE sign(sum(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN delay END)) * ((200 * ((abs(sum(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN delay END)))::HUGEINT) + 86400 * ((count(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN delay END))::HUGEINT)) // (2 * 86400 * ((count(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN delay END))::HUGEINT)))::DOUBLE / 100 END) AS avg_late_delay
FROM f WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1
