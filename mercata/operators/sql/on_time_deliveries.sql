WITH d AS (
  SELECT *, (epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date))::BIGINT AS delay_s,
    (epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp))::BIGINT AS lead_s
  FROM shop_orders WHERE order_status = 'delivered')
SELECT order_id, delay_s AS delay_seconds, CAST(floor((delay_s) / 86400.0) AS BIGINT) AS delay_days_floor
FROM d WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
  AND CAST(floor((delay_s) / 86400.0) AS BIGINT) <= 0
