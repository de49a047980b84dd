WITH cats AS (
  SELECT p.product_id, t.product_category_name_english AS product_category
  FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name),
agg AS (
  SELECT c.product_category, round(sum(i.price + i.freight_value * i.order_item_id), 2)::DOUBLE AS weighted_value
  FROM order_items i JOIN cats c ON i.product_id = c.product_id
  WHERE c.product_category IS NOT NULL GROUP BY c.product_category),
ranked AS (
  SELECT 'top' AS side, row_number() OVER (ORDER BY weighted_value DESC, product_category) AS rank, * FROM agg
  UNION ALL
  SELECT 'bottom', row_number() OVER (ORDER BY weighted_value ASC, product_category), * FROM agg)
SELECT side, rank::INTEGER AS rank, product_category, weighted_value FROM ranked WHERE rank <= 10
