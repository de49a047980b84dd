WITH sales AS (
  SELECT order_id, order_item_id, product_id, seller_id, order_purchase_timestamp AS sold_at, price
  FROM order_items JOIN shop_orders USING (order_id)),
times AS (
  SELECT product_id, seller_id, sold_at, last(price ORDER BY order_id, order_item_id) AS last_price
  FROM sales GROUP BY ALL),
previous AS (
  SELECT product_id, seller_id, sold_at,
    lag(last_price) OVER (PARTITION BY product_id, seller_id ORDER BY sold_at) AS previous_price
  FROM times)
SELECT order_id, order_item_id, product_id, seller_id, sold_at, price, previous_price,
  CASE WHEN previous_price <> 0 THEN (price - previous_price)::DOUBLE * 100 / previous_price::DOUBLE END AS change_pct
FROM sales JOIN previous USING (product_id, seller_id, sold_at)
WHERE price <> previous_price
