WITH r AS (
  SELECT order_id, sum(review_score) AS s, count(review_score) AS n,
    count(*) FILTER (WHERE review_score <= 2) AS low
  FROM order_reviews GROUP BY 1),
d AS (
  SELECT order_id, (epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date))::BIGINT AS ds
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL),
b AS (
  SELECT order_id, CASE WHEN ds <= 0 THEN 0 WHEN ds <= 3 * 86400 THEN 1 WHEN ds <= 7 * 86400 THEN 2
                        WHEN ds <= 14 * 86400 THEN 3 ELSE 4 END AS band_order
  FROM d),
a AS (
  SELECT band_order, count(*) AS delivered_orders, count(*) FILTER (WHERE r.n > 0) AS reviewed_orders,
    sum(r.s) AS s, sum(r.n) AS n, sum(r.low) AS low
  FROM b LEFT JOIN r ON b.order_id = r.order_id GROUP BY 1)
SELECT band_order::INTEGER AS band_order,
  CASE band_order WHEN 0 THEN 'on time' WHEN 1 THEN 'late 0-3 days' WHEN 2 THEN 'late 3-7 days'
                  WHEN 3 THEN 'late 7-14 days' ELSE 'late over 14 days' END AS delay_band,
  delivered_orders::BIGINT AS delivered_orders, reviewed_orders::BIGINT AS reviewed_orders,
  (CASE WHEN coalesce(n, 0) = 0 THEN NULL ELSE sign(s) * ((200 * (abs(s))::HUGEINT + n) // (2 * n))::DOUBLE / 100 END) AS avg_review_score,
  (CASE WHEN coalesce(n, 0) = 0 THEN NULL ELSE ((20000 * (low)::HUGEINT + n) // (2 * n))::DOUBLE / 100 END) AS low_score_pct
FROM a ORDER BY 1
