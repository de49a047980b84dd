SELECT order_id, order_item_id, price, freight_value,
  (price + freight_value * order_item_id)::DECIMAL(24,2) AS total_order_value FROM order_items
