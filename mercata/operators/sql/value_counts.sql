SELECT 'product_category_name' AS column_name, product_category_name AS value, count(*)::BIGINT AS count FROM (SELECT p.product_category_name, t.product_category_name_english FROM order_items i
  LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) x WHERE product_category_name IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'product_category_name_english' AS column_name, product_category_name_english AS value, count(*)::BIGINT AS count FROM (SELECT p.product_category_name, t.product_category_name_english FROM order_items i
  LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) x WHERE product_category_name_english IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'customer_unique_id' AS column_name, customer_unique_id AS value, count(*)::BIGINT AS count FROM customers WHERE customer_unique_id IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'customer_state' AS column_name, customer_state AS value, count(*)::BIGINT AS count FROM customers WHERE customer_state IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'purchase_hour' AS column_name, hour(order_purchase_timestamp)::VARCHAR AS value, count(*)::BIGINT AS count FROM shop_orders WHERE hour(order_purchase_timestamp)::VARCHAR IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'purchase_day_name' AS column_name, dayname(order_purchase_timestamp) AS value, count(*)::BIGINT AS count FROM shop_orders WHERE dayname(order_purchase_timestamp) IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'purchase_month' AS column_name, month(order_purchase_timestamp)::VARCHAR AS value, count(*)::BIGINT AS count FROM shop_orders WHERE month(order_purchase_timestamp)::VARCHAR IS NOT NULL GROUP BY 2
