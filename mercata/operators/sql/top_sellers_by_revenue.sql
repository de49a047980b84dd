SELECT s.seller_id, s.seller_city, s.seller_state, count(DISTINCT i.order_id)::BIGINT AS total_orders,
  count(*)::BIGINT AS total_items, round(sum(i.price), 2)::DOUBLE AS total_sales, round(sum(i.freight_value), 2)::DOUBLE AS total_freight,
  (CASE WHEN (count(i.price)) = 0 THEN NULL ELSE sign(sum(i.price)) * ((2 * ((abs(sum(i.price)) * 100)::HUGEINT) + ((count(i.price))::HUGEINT)) // (2 * ((count(i.price))::HUGEINT)))::DOUBLE / 100 END) AS avg_item_price
FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id
GROUP BY 1, 2, 3 ORDER BY sum(i.price) DESC, s.seller_id ASC LIMIT 10
