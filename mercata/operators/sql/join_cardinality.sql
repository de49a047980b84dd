SELECT 'orders_items' AS check_name, (SELECT count(*) FROM shop_orders)::BIGINT AS rows_before, (SELECT count(*) FROM shop_orders l LEFT JOIN order_items r ON l.order_id = r.order_id)::BIGINT AS rows_after, (SELECT count(DISTINCT order_id) FROM shop_orders)::BIGINT AS distinct_before, (SELECT count(DISTINCT l.order_id) FROM shop_orders l LEFT JOIN order_items r ON l.order_id = r.order_id)::BIGINT AS distinct_after
UNION ALL
SELECT 'items_products' AS check_name, (SELECT count(*) FROM order_items)::BIGINT AS rows_before, (SELECT count(*) FROM order_items l LEFT JOIN products r ON l.product_id = r.product_id)::BIGINT AS rows_after, (SELECT count(DISTINCT product_id) FROM order_items)::BIGINT AS distinct_before, (SELECT count(DISTINCT l.product_id) FROM order_items l LEFT JOIN products r ON l.product_id = r.product_id)::BIGINT AS distinct_after
UNION ALL
SELECT 'items_sellers' AS check_name, (SELECT count(*) FROM order_items)::BIGINT AS rows_before, (SELECT count(*) FROM order_items l LEFT JOIN sellers r ON l.seller_id = r.seller_id)::BIGINT AS rows_after, (SELECT count(DISTINCT seller_id) FROM order_items)::BIGINT AS distinct_before, (SELECT count(DISTINCT l.seller_id) FROM order_items l LEFT JOIN sellers r ON l.seller_id = r.seller_id)::BIGINT AS distinct_after
UNION ALL
SELECT 'products_items' AS check_name, (SELECT count(*) FROM products)::BIGINT AS rows_before, (SELECT count(*) FROM products l LEFT JOIN order_items r ON l.product_id = r.product_id)::BIGINT AS rows_after, (SELECT count(DISTINCT product_id) FROM products)::BIGINT AS distinct_before, (SELECT count(DISTINCT l.product_id) FROM products l LEFT JOIN order_items r ON l.product_id = r.product_id)::BIGINT AS distinct_after
UNION ALL
SELECT 'payments_orders' AS check_name, (SELECT count(*) FROM order_payments)::BIGINT AS rows_before, (SELECT count(*) FROM order_payments l LEFT JOIN shop_orders r ON l.order_id = r.order_id)::BIGINT AS rows_after, (SELECT count(DISTINCT order_id) FROM order_payments)::BIGINT AS distinct_before, (SELECT count(DISTINCT l.order_id) FROM order_payments l LEFT JOIN shop_orders r ON l.order_id = r.order_id)::BIGINT AS distinct_after
UNION ALL
SELECT 'items_by_seller' AS check_name, (SELECT count(*) FROM order_items)::BIGINT AS rows_before, (SELECT count(*) FROM order_items l LEFT JOIN sellers r ON l.seller_id = r.seller_id)::BIGINT AS rows_after, (SELECT count(DISTINCT seller_id) FROM order_items)::BIGINT AS distinct_before, (SELECT count(DISTINCT r.seller_id) FROM order_items l LEFT JOIN sellers r ON l.seller_id = r.seller_id)::BIGINT AS distinct_after
UNION ALL
SELECT 'reviews_orders' AS check_name, (SELECT count(*) FROM order_reviews)::BIGINT AS rows_before, (SELECT count(*) FROM order_reviews l LEFT JOIN shop_orders r ON l.order_id = r.order_id)::BIGINT AS rows_after, (SELECT count(DISTINCT order_id) FROM order_reviews)::BIGINT AS distinct_before, (SELECT count(DISTINCT l.order_id) FROM order_reviews l LEFT JOIN shop_orders r ON l.order_id = r.order_id)::BIGINT AS distinct_after
