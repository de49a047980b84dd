WITH cats AS (
  SELECT p.product_id, t.product_category_name_english AS product_category
  FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name),
agg AS (
  SELECT c.product_category, sum(i.price + i.freight_value) AS rev
  FROM order_items i JOIN cats c ON i.product_id = c.product_id
  WHERE c.product_category IS NOT NULL GROUP BY c.product_category),
w AS (
  SELECT product_category, rev, row_number() OVER (ORDER BY rev DESC, product_category) AS rank,
    sum(rev) OVER (ORDER BY rev DESC, product_category ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
    sum(rev) OVER () AS total
  FROM agg)
SELECT product_category, round(rev, 2)::DOUBLE AS revenue,
  (CASE WHEN ((total * 100)) = 0 THEN NULL ELSE ((20000 * (((rev * 100))::HUGEINT) + (((total * 100))::HUGEINT)) // (2 * (((total * 100))::HUGEINT)))::DOUBLE / 100 END) AS share_pct, rank::INTEGER AS rank,
  (CASE WHEN ((total * 100)) = 0 THEN NULL ELSE ((20000 * (((cum * 100))::HUGEINT) + (((total * 100))::HUGEINT)) // (2 * (((total * 100))::HUGEINT)))::DOUBLE / 100 END) AS cumulative_share_pct
FROM w
