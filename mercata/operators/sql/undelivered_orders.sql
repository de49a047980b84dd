SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, order_status, count(DISTINCT order_id)::BIGINT AS orders
FROM shop_orders WHERE order_status IS DISTINCT FROM 'delivered' GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 3 DESC, 2 NULLS LAST
