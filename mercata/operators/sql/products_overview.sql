SELECT 'products' AS metric, count(DISTINCT product_id)::BIGINT AS value FROM products UNION ALL
SELECT 'categories', count(DISTINCT product_category_name)::BIGINT FROM products
