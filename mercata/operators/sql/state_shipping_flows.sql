WITH legs AS (
  SELECT i.order_id, s.seller_state, count(*) AS n_items, sum(i.freight_value) AS f
  FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id GROUP BY 1, 2),
o AS (
  SELECT order_id, customer_id,
    order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AS done,
    order_delivered_customer_date > order_estimated_delivery_date AS late,
    CAST(trunc(((epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp))::BIGINT) / 86400.0) AS BIGINT) AS days
  FROM shop_orders),
a AS (
  SELECT l.seller_state, c.customer_state, count(*) AS orders, sum(l.n_items) AS items,
    (sum(l.f) * 100)::HUGEINT AS fc,
    count(*) FILTER (WHERE done) AS delivered_orders,
    count(*) FILTER (WHERE done AND late) AS late_orders,
    sum(days) FILTER (WHERE done) AS ds, count(days) FILTER (WHERE done) AS dn
  FROM legs l JOIN o ON l.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id
  GROUP BY 1, 2)
SELECT seller_state, customer_state, orders::BIGINT AS orders, items::BIGINT AS items,
  (fc::DOUBLE / 100) AS freight_value,
  (CASE WHEN items = 0 THEN NULL ELSE sign(fc) * ((2 * abs(fc) + items) // (2 * items))::DOUBLE / 100 END) AS avg_item_freight,
  delivered_orders::BIGINT AS delivered_orders,
  (CASE WHEN dn = 0 THEN NULL ELSE sign(ds) * ((200 * (abs(ds))::HUGEINT + dn) // (2 * dn))::DOUBLE / 100 END) AS avg_delivery_days,
  (CASE WHEN delivered_orders = 0 THEN NULL ELSE ((20000 * (late_orders)::HUGEINT + delivered_orders) // (2 * delivered_orders))::DOUBLE / 100 END) AS late_pct
FROM a ORDER BY orders DESC, seller_state, customer_state
