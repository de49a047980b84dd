WITH cats AS (
  SELECT p.product_id, t.product_category_name_english AS product_category
  FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name),
j AS (
  SELECT c.product_category, i.order_id, i.price, r.review_id, r.review_score
  FROM order_items i JOIN cats c ON i.product_id = c.product_id
  LEFT JOIN order_reviews r ON i.order_id = r.order_id)
SELECT product_category, count(DISTINCT order_id)::BIGINT AS orders_containing_category,
  count(*)::BIGINT AS units_sold, round(sum(price), 2)::DOUBLE AS product_revenue,
  (CASE WHEN (count(price)) = 0 THEN NULL ELSE sign(sum(price)) * ((2 * ((abs(sum(price)) * 100)::HUGEINT) + ((count(price))::HUGEINT)) // (2 * ((count(price))::HUGEINT)))::DOUBLE / 100 END) AS avg_price,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(sum(coalesce(review_score, 0))) * ((200 * ((abs(sum(coalesce(review_score, 0))))::HUGEINT) + ((count(*))::HUGEINT)) // (2 * ((count(*))::HUGEINT)))::DOUBLE / 100 END) AS avg_review_score,
  count(DISTINCT review_id)::BIGINT AS total_reviews
FROM j GROUP BY product_category
ORDER BY sum(price) DESC, product_category ASC NULLS LAST
