SELECT 'total_orders' AS metric, count(DISTINCT order_id)::VARCHAR AS value FROM shop_orders UNION ALL
SELECT 'delivered_orders', count(DISTINCT CASE WHEN order_status = 'delivered' THEN order_id END)::VARCHAR FROM shop_orders UNION ALL
SELECT 'canceled_orders', count(DISTINCT CASE WHEN order_status = 'canceled' THEN order_id END)::VARCHAR FROM shop_orders UNION ALL
SELECT 'first_purchase_date', strftime(min(order_purchase_timestamp)::DATE, '%Y-%m-%d') FROM shop_orders UNION ALL
SELECT 'last_purchase_date', strftime(max(order_purchase_timestamp)::DATE, '%Y-%m-%d') FROM shop_orders
