SELECT 'shop_orders' AS table_name, 'order_id' AS key_columns, (SELECT count(*) FROM shop_orders)::BIGINT AS row_count, (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders))::BIGINT AS distinct_keys, (SELECT count(*) FROM shop_orders) = (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders)) AS is_unique
UNION ALL
SELECT 'order_items' AS table_name, 'order_id,order_item_id' AS key_columns, (SELECT count(*) FROM order_items)::BIGINT AS row_count, (SELECT count(*) FROM (SELECT DISTINCT order_id,order_item_id FROM order_items))::BIGINT AS distinct_keys, (SELECT count(*) FROM order_items) = (SELECT count(*) FROM (SELECT DISTINCT order_id,order_item_id FROM order_items)) AS is_unique
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS key_columns, (SELECT count(*) FROM sellers)::BIGINT AS row_count, (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers))::BIGINT AS distinct_keys, (SELECT count(*) FROM sellers) = (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers)) AS is_unique
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS key_columns, (SELECT count(*) FROM order_reviews)::BIGINT AS row_count, (SELECT count(*) FROM (SELECT DISTINCT review_id FROM order_reviews))::BIGINT AS distinct_keys, (SELECT count(*) FROM order_reviews) = (SELECT count(*) FROM (SELECT DISTINCT review_id FROM order_reviews)) AS is_unique
