WITH bought AS (
  SELECT DISTINCT customer_unique_id, product_category_name_english AS category
  FROM order_items JOIN shop_orders USING (order_id) JOIN customers USING (customer_id)
  JOIN products USING (product_id) JOIN category_translation USING (product_category_name)),
buyers AS (SELECT category, count(*) AS n FROM bought GROUP BY category)
SELECT a.category AS category_a, b.category AS category_b, any_value(ba.n) AS buyers_a, any_value(bb.n) AS buyers_b,
  count(*) AS buyers_both,
  count(*)::DOUBLE * (SELECT count(DISTINCT customer_unique_id) FROM bought) / (any_value(ba.n)::DOUBLE * any_value(bb.n)) AS lift
FROM bought a JOIN bought b ON a.customer_unique_id = b.customer_unique_id AND a.category < b.category
JOIN buyers ba ON ba.category = a.category JOIN buyers bb ON bb.category = b.category
GROUP BY a.category, b.category
