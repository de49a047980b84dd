WITH per_order AS (
  SELECT i.order_id, sum(i.price + i.freight_value) AS v FROM order_items i
  WHERE i.order_id IN (SELECT order_id FROM shop_orders) GROUP BY 1),
s AS (
  SELECT (SELECT round(sum(price + freight_value), 2)::DOUBLE FROM order_items) AS total_revenue,
    (SELECT count(DISTINCT order_id) FROM shop_orders) AS total_orders,
    (SELECT count(*) FROM order_items) AS total_order_items,
    (SELECT (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(sum(v)) * ((2 * ((abs(sum(v)) * 100)::HUGEINT) + ((count(*))::HUGEINT)) // (2 * ((count(*))::HUGEINT)))::DOUBLE / 100 END) FROM per_order) AS average_order_value,
    (SELECT count(DISTINCT customer_id) FROM customers) AS total_customers,
    (SELECT count(DISTINCT seller_id) FROM sellers) AS total_sellers,
    (SELECT count(DISTINCT t.product_category_name_english) FROM products p
       JOIN category_translation t ON p.product_category_name = t.product_category_name) AS total_product_categories)
SELECT 'total_revenue' AS metric, total_revenue::DOUBLE AS value FROM s UNION ALL
SELECT 'total_orders', total_orders::DOUBLE FROM s UNION ALL
SELECT 'total_order_items', total_order_items::DOUBLE FROM s UNION ALL
SELECT 'average_order_value', average_order_value::DOUBLE FROM s UNION ALL
SELECT 'total_customers', total_customers::DOUBLE FROM s UNION ALL
SELECT 'total_sellers', total_sellers::DOUBLE FROM s UNION ALL
SELECT 'total_product_categories', total_product_categories::DOUBLE FROM s
