WITH cats AS (
  SELECT p.product_id, t.product_category_name_english AS product_category
  FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name),
agg AS (
  SELECT c.product_category, avg(r.review_score)::DOUBLE AS mean_score
  FROM order_items i LEFT JOIN cats c ON i.product_id = c.product_id
  LEFT JOIN order_reviews r ON i.order_id = r.order_id
  WHERE c.product_category IS NOT NULL GROUP BY c.product_category),
ranked AS (
  SELECT 'top' AS side, row_number() OVER (ORDER BY mean_score DESC NULLS LAST, product_category) AS rank, * FROM agg
  UNION ALL
  SELECT 'bottom', row_number() OVER (ORDER BY mean_score ASC NULLS LAST, product_category), * FROM agg)
SELECT side, rank::INTEGER AS rank, product_category, mean_score FROM ranked WHERE rank <= 10
