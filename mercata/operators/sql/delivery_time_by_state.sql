WITH d AS (
  SELECT *, (epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date))::BIGINT AS delay_s,
    (epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp))::BIGINT AS lead_s
  FROM shop_orders WHERE order_status = 'delivered')
SELECT c.customer_state AS state, count(DISTINCT d.order_id)::BIGINT AS delivered_orders,
  (CASE WHEN (count(CAST(trunc((lead_s) / 86400.0) AS BIGINT))) = 0 THEN NULL ELSE sign(sum(CAST(trunc((lead_s) / 86400.0) AS BIGINT))) * ((200 * ((abs(sum(CAST(trunc((lead_s) / 86400.0) AS BIGINT))))::HUGEINT) + ((count(CAST(trunc((lead_s) / 86400.0) AS BIGINT)))::HUGEINT)) // (2 * ((count(CAST(trunc((lead_s) / 86400.0) AS BIGINT)))::HUGEINT)))::DOUBLE / 100 END) AS avg_delivery_days,
  (CASE WHEN (count(CAST(trunc((delay_s) / 86400.0) AS BIGINT))) = 0 THEN NULL ELSE sign(sum(CAST(trunc((delay_s) / 86400.0) AS BIGINT))) * ((200 * ((abs(sum(CAST(trunc((delay_s) / 86400.0) AS BIGINT))))::HUGEINT) + ((count(CAST(trunc((delay_s) / 86400.0) AS BIGINT)))::HUGEINT)) // (2 * ((count(CAST(trunc((delay_s) / 86400.0) AS BIGINT)))::HUGEINT)))::DOUBLE / 100 END) AS avg_delay_days
FROM d JOIN customers c ON d.customer_id = c.customer_id
WHERE d.order_delivered_customer_date IS NOT NULL
GROUP BY 1 ORDER BY avg_delivery_days DESC NULLS LAST, state ASC
