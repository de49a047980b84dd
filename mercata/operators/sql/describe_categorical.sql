SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, (SELECT count(order_id) FROM shop_orders)::BIGINT AS count,
  (SELECT count(DISTINCT order_id) FROM shop_orders)::BIGINT AS unique,
  (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id ORDER BY count(*) DESC, order_id ASC LIMIT 1) AS top,
  (SELECT count(*) FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id ORDER BY count(*) DESC, order_id ASC LIMIT 1)::BIGINT AS freq
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, (SELECT count(customer_id) FROM shop_orders)::BIGINT AS count,
  (SELECT count(DISTINCT customer_id) FROM shop_orders)::BIGINT AS unique,
  (SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY count(*) DESC, customer_id ASC LIMIT 1) AS top,
  (SELECT count(*) FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY count(*) DESC, customer_id ASC LIMIT 1)::BIGINT AS freq
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, (SELECT count(order_status) FROM shop_orders)::BIGINT AS count,
  (SELECT count(DISTINCT order_status) FROM shop_orders)::BIGINT AS unique,
  (SELECT order_status FROM shop_orders WHERE order_status IS NOT NULL GROUP BY order_status ORDER BY count(*) DESC, order_status ASC LIMIT 1) AS top,
  (SELECT count(*) FROM shop_orders WHERE order_status IS NOT NULL GROUP BY order_status ORDER BY count(*) DESC, order_status ASC LIMIT 1)::BIGINT AS freq
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, (SELECT count(customer_id) FROM customers)::BIGINT AS count,
  (SELECT count(DISTINCT customer_id) FROM customers)::BIGINT AS unique,
  (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY count(*) DESC, customer_id ASC LIMIT 1) AS top,
  (SELECT count(*) FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY count(*) DESC, customer_id ASC LIMIT 1)::BIGINT AS freq
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, (SELECT count(customer_unique_id) FROM customers)::BIGINT AS count,
  (SELECT count(DISTINCT customer_unique_id) FROM customers)::BIGINT AS unique,
  (SELECT customer_unique_id FROM customers WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id ORDER BY count(*) DESC, customer_unique_id ASC LIMIT 1) AS top,
  (SELECT count(*) FROM customers WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id ORDER BY count(*) DESC, customer_unique_id ASC LIMIT 1)::BIGINT AS freq
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, (SELECT count(customer_zip_code_prefix) FROM customers)::BIGINT AS count,
  (SELECT count(DISTINCT customer_zip_code_prefix) FROM customers)::BIGINT AS unique,
  (SELECT customer_zip_code_prefix FROM customers WHERE customer_zip_code_prefix IS NOT NULL GROUP BY customer_zip_code_prefix ORDER BY count(*) DESC, customer_zip_code_prefix ASC LIMIT 1) AS top,
  (SELECT count(*) FROM customers WHERE customer_zip_code_prefix IS NOT NULL GROUP BY customer_zip_code_prefix ORDER BY count(*) DESC, customer_zip_code_prefix ASC LIMIT 1)::BIGINT AS freq
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, (SELECT count(customer_city) FROM customers)::BIGINT AS count,
  (SELECT count(DISTINCT customer_city) FROM customers)::BIGINT AS unique,
  (SELECT customer_city FROM customers WHERE customer_city IS NOT NULL GROUP BY customer_city ORDER BY count(*) DESC, customer_city ASC LIMIT 1) AS top,
  (SELECT count(*) FROM customers WHERE customer_city IS NOT NULL GROUP BY customer_city ORDER BY count(*) DESC, customer_city ASC LIMIT 1)::BIGINT AS freq
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, (SELECT count(customer_state) FROM customers)::BIGINT AS count,
  (SELECT count(DISTINCT customer_state) FROM customers)::BIGINT AS unique,
  (SELECT customer_state FROM customers WHERE customer_state IS NOT NULL GROUP BY customer_state ORDER BY count(*) DESC, customer_state ASC LIMIT 1) AS top,
  (SELECT count(*) FROM customers WHERE customer_state IS NOT NULL GROUP BY customer_state ORDER BY count(*) DESC, customer_state ASC LIMIT 1)::BIGINT AS freq
