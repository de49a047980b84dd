SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
  (i.price + i.freight_value)::DECIMAL(13,2) AS item_value, o.customer_id, o.order_status, o.order_purchase_timestamp,
  o.order_delivered_customer_date, o.order_estimated_delivery_date
FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id
