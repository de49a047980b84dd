WITH cats AS (
  SELECT p.product_id, t.product_category_name_english AS product_category
  FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name),
j AS (
  SELECT c.product_category, r.review_id, r.review_score
  FROM order_reviews r JOIN order_items i ON r.order_id = i.order_id
  JOIN cats c ON i.product_id = c.product_id),
agg AS (
  SELECT product_category, count(DISTINCT review_id)::BIGINT AS review_count,
    (CASE WHEN (count(review_score)) = 0 THEN NULL ELSE sign(sum(review_score)) * ((200 * ((abs(sum(review_score)))::HUGEINT) + ((count(review_score))::HUGEINT)) // (2 * ((count(review_score))::HUGEINT)))::DOUBLE / 100 END) AS avg_review_score,
    min(review_score) AS min_score, max(review_score) AS max_score
  FROM j GROUP BY product_category)
SELECT product_category, review_count, avg_review_score FROM agg WHERE review_count >= 10
ORDER BY avg_review_score DESC NULLS LAST, product_category ASC NULLS LAST LIMIT 10
