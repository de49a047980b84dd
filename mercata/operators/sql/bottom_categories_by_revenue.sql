WITH cats AS (
  SELECT p.product_id, t.product_category_name_english AS product_category
  FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name)
SELECT c.product_category, count(*)::BIGINT AS units_sold,
  round(sum(i.price), 2)::DOUBLE AS product_revenue, round(sum(i.freight_value), 2)::DOUBLE AS freight_revenue,
  round(sum(i.price + i.freight_value), 2)::DOUBLE AS total_revenue
FROM order_items i JOIN cats c ON i.product_id = c.product_id
GROUP BY c.product_category
ORDER BY sum(i.price + i.freight_value) ASC, c.product_category ASC NULLS LAST
LIMIT 10
