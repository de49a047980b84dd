SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders)::BIGINT AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))::BIGINT AS distinct_rows, ((SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)))::BIGINT AS duplicate_rows
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers)::BIGINT AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers))::BIGINT AS distinct_rows, ((SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)))::BIGINT AS duplicate_rows
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items)::BIGINT AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))::BIGINT AS distinct_rows, ((SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)))::BIGINT AS duplicate_rows
UNION ALL
SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments)::BIGINT AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments))::BIGINT AS distinct_rows, ((SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)))::BIGINT AS duplicate_rows
UNION ALL
SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews)::BIGINT AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews))::BIGINT AS distinct_rows, ((SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)))::BIGINT AS duplicate_rows
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products)::BIGINT AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM products))::BIGINT AS distinct_rows, ((SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)))::BIGINT AS duplicate_rows
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers)::BIGINT AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers))::BIGINT AS distinct_rows, ((SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)))::BIGINT AS duplicate_rows
UNION ALL
SELECT 'geolocations' AS table_name, (SELECT count(*) FROM geolocations)::BIGINT AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocations))::BIGINT AS distinct_rows, ((SELECT count(*) FROM geolocations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocations)))::BIGINT AS duplicate_rows
UNION ALL
SELECT 'category_translation' AS table_name, (SELECT count(*) FROM category_translation)::BIGINT AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation))::BIGINT AS distinct_rows, ((SELECT count(*) FROM category_translation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)))::BIGINT AS duplicate_rows
