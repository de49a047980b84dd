SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, (count(*) - count(order_id))::BIGINT AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, (count(*) - count(customer_id))::BIGINT AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, (count(*) - count(order_status))::BIGINT AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, (count(*) - count(order_purchase_timestamp))::BIGINT AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, (count(*) - count(order_approved_at))::BIGINT AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, (count(*) - count(order_delivered_carrier_date))::BIGINT AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, (count(*) - count(order_delivered_customer_date))::BIGINT AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, (count(*) - count(order_estimated_delivery_date))::BIGINT AS null_count FROM shop_orders
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, (count(*) - count(customer_id))::BIGINT AS null_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, (count(*) - count(customer_unique_id))::BIGINT AS null_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, (count(*) - count(customer_zip_code_prefix))::BIGINT AS null_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, (count(*) - count(customer_city))::BIGINT AS null_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, (count(*) - count(customer_state))::BIGINT AS null_count FROM customers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, (count(*) - count(order_id))::BIGINT AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, (count(*) - count(order_item_id))::BIGINT AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, (count(*) - count(product_id))::BIGINT AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, (count(*) - count(seller_id))::BIGINT AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, (count(*) - count(shipping_limit_date))::BIGINT AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, (count(*) - count(price))::BIGINT AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, (count(*) - count(freight_value))::BIGINT AS null_count FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, (count(*) - count(order_id))::BIGINT AS null_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, (count(*) - count(payment_sequential))::BIGINT AS null_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, (count(*) - count(payment_type))::BIGINT AS null_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, (count(*) - count(payment_installments))::BIGINT AS null_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, (count(*) - count(payment_value))::BIGINT AS null_count FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, (count(*) - count(review_id))::BIGINT AS null_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, (count(*) - count(order_id))::BIGINT AS null_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, (count(*) - count(review_score))::BIGINT AS null_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, (count(*) - count(review_comment_title))::BIGINT AS null_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, (count(*) - count(review_comment_message))::BIGINT AS null_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, (count(*) - count(review_creation_date))::BIGINT AS null_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, (count(*) - count(review_answer_timestamp))::BIGINT AS null_count FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, (count(*) - count(product_id))::BIGINT AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, (count(*) - count(product_category_name))::BIGINT AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, (count(*) - count(product_name_lenght))::BIGINT AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, (count(*) - count(product_description_lenght))::BIGINT AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, (count(*) - count(product_photos_qty))::BIGINT AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, (count(*) - count(product_weight_g))::BIGINT AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, (count(*) - count(product_length_cm))::BIGINT AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, (count(*) - count(product_height_cm))::BIGINT AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, (count(*) - count(product_width_cm))::BIGINT AS null_count FROM products
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, (count(*) - count(seller_id))::BIGINT AS null_count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, (count(*) - count(seller_zip_code_prefix))::BIGINT AS null_count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, (count(*) - count(seller_city))::BIGINT AS null_count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, (count(*) - count(seller_state))::BIGINT AS null_count FROM sellers
UNION ALL
SELECT 'geolocations' AS table_name, 'geolocation_zip_code_prefix' AS column_name, (count(*) - count(geolocation_zip_code_prefix))::BIGINT AS null_count FROM geolocations
UNION ALL
SELECT 'geolocations' AS table_name, 'geolocation_lat' AS column_name, (count(*) - count(geolocation_lat))::BIGINT AS null_count FROM geolocations
UNION ALL
SELECT 'geolocations' AS table_name, 'geolocation_lng' AS column_name, (count(*) - count(geolocation_lng))::BIGINT AS null_count FROM geolocations
UNION ALL
SELECT 'geolocations' AS table_name, 'geolocation_city' AS column_name, (count(*) - count(geolocation_city))::BIGINT AS null_count FROM geolocations
UNION ALL
SELECT 'geolocations' AS table_name, 'geolocation_state' AS column_name, (count(*) - count(geolocation_state))::BIGINT AS null_count FROM geolocations
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, (count(*) - count(product_category_name))::BIGINT AS null_count FROM category_translation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, (count(*) - count(product_category_name_english))::BIGINT AS null_count FROM category_translation
