SELECT 'order_items' AS table_name, 'order_id' AS key_columns, ((SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_items)))::BIGINT AS extra_rows
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS key_columns, ((SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_payments)))::BIGINT AS extra_rows
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS key_columns, ((SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT customer_unique_id FROM customers)))::BIGINT AS extra_rows
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS key_columns, ((SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers)))::BIGINT AS extra_rows
UNION ALL
SELECT 'order_items' AS table_name, 'order_id,order_item_id' AS key_columns, ((SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT order_id,order_item_id FROM order_items)))::BIGINT AS extra_rows
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS key_columns, ((SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_reviews)))::BIGINT AS extra_rows
