SELECT * FROM shop_orders ORDER BY order_purchase_timestamp ASC NULLS LAST, order_id ASC LIMIT 10
