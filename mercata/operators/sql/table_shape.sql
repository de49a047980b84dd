SELECT 'shop_orders' AS table_name, count(*)::BIGINT AS row_count, 8::INTEGER AS column_count FROM shop_orders
UNION ALL
SELECT 'customers' AS table_name, count(*)::BIGINT AS row_count, 5::INTEGER AS column_count FROM customers
UNION ALL
SELECT 'order_items' AS table_name, count(*)::BIGINT AS row_count, 7::INTEGER AS column_count FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, count(*)::BIGINT AS row_count, 5::INTEGER AS column_count FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, count(*)::BIGINT AS row_count, 7::INTEGER AS column_count FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, count(*)::BIGINT AS row_count, 9::INTEGER AS column_count FROM products
UNION ALL
SELECT 'sellers' AS table_name, count(*)::BIGINT AS row_count, 4::INTEGER AS column_count FROM sellers
UNION ALL
SELECT 'geolocations' AS table_name, count(*)::BIGINT AS row_count, 5::INTEGER AS column_count FROM geolocations
UNION ALL
SELECT 'category_translation' AS table_name, count(*)::BIGINT AS row_count, 2::INTEGER AS column_count FROM category_translation
