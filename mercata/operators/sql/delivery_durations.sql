WITH d AS (
  SELECT order_id, order_status, (epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date))::BIGINT AS delay_seconds,
    (epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp))::BIGINT AS lead_time_seconds FROM shop_orders)
SELECT *, CAST(trunc((delay_seconds) / 86400.0) AS BIGINT) AS delay_days_trunc, CAST(floor((delay_seconds) / 86400.0) AS BIGINT) AS delay_days_floor FROM d
