WITH pairs AS (SELECT DISTINCT order_id, seller_id FROM order_items),
d AS (SELECT order_id, CAST(trunc(((epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date))::BIGINT) / 86400.0) AS BIGINT) AS dd,
        order_delivered_customer_date > order_estimated_delivery_date AS late
      FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
a AS (SELECT p.seller_id, count(*) AS delivered_orders, count(*) FILTER (WHERE late) AS late_orders,
        (CASE WHEN (count(dd)) = 0 THEN NULL ELSE sign(sum(dd)) * ((200 * ((abs(sum(dd)))::HUGEINT) + ((count(dd))::HUGEINT)) // (2 * ((count(dd))::HUGEINT)))::DOUBLE / 100 END) AS avg_delay_days
      FROM pairs p JOIN d ON p.order_id = d.order_id GROUP BY 1)
SELECT a.seller_id, s.seller_city, s.seller_state, a.delivered_orders::BIGINT AS delivered_orders,
  a.late_orders::BIGINT AS late_orders, (CASE WHEN (a.delivered_orders) = 0 THEN NULL ELSE ((20000 * ((a.late_orders)::HUGEINT) + ((a.delivered_orders)::HUGEINT)) // (2 * ((a.delivered_orders)::HUGEINT)))::DOUBLE / 100 END) AS late_rate_pct, a.avg_delay_days
FROM a JOIN sellers s ON a.seller_id = s.seller_id ORDER BY late_orders DESC, seller_id
