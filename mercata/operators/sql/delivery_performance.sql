WITH d AS (
  SELECT *, (epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date))::BIGINT AS delay_s,
    (epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp))::BIGINT AS lead_s
  FROM shop_orders WHERE order_status = 'delivered')
SELECT order_id, order_purchase_timestamp, order_estimated_delivery_date, order_delivered_customer_date,
  delay_s AS delay_seconds, CAST(trunc((delay_s) / 86400.0) AS BIGINT)::INTEGER AS delay_days,
  CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 'On Time' ELSE 'Late' END AS delivery_status
FROM d WHERE order_delivered_customer_date IS NOT NULL
