SELECT (SELECT count(DISTINCT order_id) FROM shop_orders)::BIGINT AS order_ids,
  (SELECT count(DISTINCT order_id) FROM order_items)::BIGINT AS item_order_ids,
  (SELECT count(DISTINCT order_id) FROM shop_orders WHERE order_id IN (SELECT order_id FROM order_items))::BIGINT AS common_order_ids
