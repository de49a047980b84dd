WITH d AS (
  SELECT *, (epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date))::BIGINT AS delay_s,
    (epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp))::BIGINT AS lead_s
  FROM shop_orders WHERE order_status = 'delivered'),
s AS (
  SELECT count(DISTINCT order_id) AS total_delivered,
    count(DISTINCT CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN order_id END) AS on_time,
    count(DISTINCT CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN order_id END) AS late,
    (CASE WHEN (count(CASE WHEN order_delivered_customer_date IS NOT NULL THEN CAST(trunc((delay_s) / 86400.0) AS BIGINT) END)) = 0 THEN NULL ELSE sign(sum(CASE WHEN order_delivered_customer_date IS NOT NULL THEN CAST(trunc((delay_s) / 86400.0) AS BIGINT) END)) * ((200 * ((abs(sum(CASE WHEN order_delivered_customer_date IS NOT NULL THEN CAST(trunc((delay_s) / 86400.0) AS BIGINT) END)))::HUGEINT) + ((count(CASE WHEN order_delivered_customer_date IS NOT NULL THEN CAST(trunc((delay_s) / 86400.0) AS BIGINT) END))::HUGEINT)) // (2 * ((count(CASE WHEN order_delivered_customer_date IS NOT NULL THEN CAST(trunc((delay_s) / 86400.0) AS BIGINT) END))::HUGEINT)))::DOUBLE / 100 END) AS avg_delay_days,
    quantile_cont(CASE WHEN order_delivered_customer_date IS NOT NULL THEN CAST(trunc((delay_s) / 86400.0) AS BIGINT) END, 0.5) AS median_delay_days
  FROM d)
SELECT 'total_delivered' AS metric, total_delivered::DOUBLE AS value FROM s UNION ALL
SELECT 'on_time', on_time::DOUBLE FROM s UNION ALL
SELECT 'late', late::DOUBLE FROM s UNION ALL
SELECT 'avg_delay_days', avg_delay_days::DOUBLE FROM s UNION ALL
SELECT 'median_delay_days', median_delay_days::DOUBLE FROM s
