SELECT 'item_rows' AS metric, count(*)::BIGINT AS value FROM order_items UNION ALL
SELECT 'orders', count(DISTINCT order_id)::BIGINT FROM order_items UNION ALL
SELECT 'sellers', count(DISTINCT seller_id)::BIGINT FROM order_items
