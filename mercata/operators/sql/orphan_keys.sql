SELECT 'items_without_orders' AS check_name, (SELECT count(DISTINCT a.order_id) FROM order_items a WHERE a.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders b WHERE b.order_id = a.order_id))::BIGINT AS orphan_keys
UNION ALL
SELECT 'orders_without_items' AS check_name, (SELECT count(DISTINCT a.order_id) FROM shop_orders a WHERE a.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_items b WHERE b.order_id = a.order_id))::BIGINT AS orphan_keys
UNION ALL
SELECT 'products_without_items' AS check_name, (SELECT count(DISTINCT a.product_id) FROM products a WHERE a.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_items b WHERE b.product_id = a.product_id))::BIGINT AS orphan_keys
UNION ALL
SELECT 'sellers_without_items' AS check_name, (SELECT count(DISTINCT a.seller_id) FROM sellers a WHERE a.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_items b WHERE b.seller_id = a.seller_id))::BIGINT AS orphan_keys
UNION ALL
SELECT 'items_without_products' AS check_name, (SELECT count(DISTINCT a.product_id) FROM order_items a WHERE a.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products b WHERE b.product_id = a.product_id))::BIGINT AS orphan_keys
UNION ALL
SELECT 'items_without_sellers' AS check_name, (SELECT count(DISTINCT a.seller_id) FROM order_items a WHERE a.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers b WHERE b.seller_id = a.seller_id))::BIGINT AS orphan_keys
UNION ALL
SELECT 'payments_without_orders' AS check_name, (SELECT count(DISTINCT a.order_id) FROM order_payments a WHERE a.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders b WHERE b.order_id = a.order_id))::BIGINT AS orphan_keys
UNION ALL
SELECT 'orders_without_payments' AS check_name, (SELECT count(DISTINCT a.order_id) FROM shop_orders a WHERE a.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_payments b WHERE b.order_id = a.order_id))::BIGINT AS orphan_keys
UNION ALL
SELECT 'reviews_without_orders' AS check_name, (SELECT count(DISTINCT a.order_id) FROM order_reviews a WHERE a.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders b WHERE b.order_id = a.order_id))::BIGINT AS orphan_keys
UNION ALL
SELECT 'orders_without_reviews' AS check_name, (SELECT count(DISTINCT a.order_id) FROM shop_orders a WHERE a.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_reviews b WHERE b.order_id = a.order_id))::BIGINT AS orphan_keys
