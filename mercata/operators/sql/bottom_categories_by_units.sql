WITH cats AS (
  SELECT p.product_id, t.product_category_name_english AS product_category
  FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name),
all_items AS (SELECT count(*) AS n FROM order_items)
SELECT c.product_category, count(*)::BIGINT AS units_sold, (CASE WHEN (any_value(a.n)) = 0 THEN NULL ELSE ((20000 * ((count(*))::HUGEINT) + ((any_value(a.n))::HUGEINT)) // (2 * ((any_value(a.n))::HUGEINT)))::DOUBLE / 100 END) AS pct_of_total
FROM order_items i JOIN cats c ON i.product_id = c.product_id CROSS JOIN all_items a
GROUP BY c.product_category
ORDER BY units_sold ASC, c.product_category ASC NULLS LAST
LIMIT 10
