SELECT order_id, order_purchase_timestamp, hour(order_purchase_timestamp)::INTEGER AS purchase_hour,
  dayname(order_purchase_timestamp) AS purchase_day_name, month(order_purchase_timestamp)::INTEGER AS purchase_month FROM shop_orders
