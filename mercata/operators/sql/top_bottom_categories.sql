WITH cats AS (
  SELECT p.product_id, t.product_category_name_english AS product_category
  FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name), pay AS (SELECT order_id, sum(payment_value) AS sales FROM order_payments GROUP BY 1),
bridge AS (SELECT DISTINCT i.order_id, c.product_category FROM order_items i JOIN cats c ON i.product_id = c.product_id
           WHERE c.product_category IS NOT NULL),
agg AS (SELECT b.product_category, round(coalesce(sum(pay.sales), 0), 2)::DOUBLE AS sales
        FROM bridge b JOIN shop_orders o ON b.order_id = o.order_id LEFT JOIN pay ON o.order_id = pay.order_id
        GROUP BY 1),
ranked AS (
  SELECT 'top' AS side, row_number() OVER (ORDER BY sales DESC NULLS LAST, product_category) AS rank, * FROM agg
  UNION ALL
  SELECT 'bottom', row_number() OVER (ORDER BY sales ASC NULLS LAST, product_category), * FROM agg)
SELECT side, rank::INTEGER AS rank, product_category, sales FROM ranked WHERE rank <= 5
