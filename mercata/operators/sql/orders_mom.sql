WITH m AS (SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, count(DISTINCT order_id) AS orders
      FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
j AS (SELECT m.month, m.orders, p.orders AS prior FROM m LEFT JOIN m p ON p.month + INTERVAL 1 MONTH = m.month)
SELECT month, orders::BIGINT AS orders, prior::BIGINT AS prior_orders, (orders - prior)::BIGINT AS variance,
  (CASE WHEN (prior) IS NULL OR (prior) = 0 THEN NULL ELSE (sign((((orders - prior))::HUGEINT)) * sign(((prior)::HUGEINT)) * ((20000 * abs((((orders - prior))::HUGEINT)) + abs(((prior)::HUGEINT))) // (2 * abs(((prior)::HUGEINT)))))::DOUBLE / 100 END) AS mom_pct, (CASE WHEN (prior) IS NULL OR (prior) = 0 THEN NULL ELSE (CASE WHEN (sign((((orders - prior))::HUGEINT)) * sign(((prior)::HUGEINT)) * ((2000 * abs((((orders - prior))::HUGEINT)) + abs(((prior)::HUGEINT))) // (2 * abs(((prior)::HUGEINT))))) >= 0 THEN '+' ELSE '-' END) || (abs((sign((((orders - prior))::HUGEINT)) * sign(((prior)::HUGEINT)) * ((2000 * abs((((orders - prior))::HUGEINT)) + abs(((prior)::HUGEINT))) // (2 * abs(((prior)::HUGEINT)))))) // 10)::VARCHAR || '.' || (abs((sign((((orders - prior))::HUGEINT)) * sign(((prior)::HUGEINT)) * ((2000 * abs((((orders - prior))::HUGEINT)) + abs(((prior)::HUGEINT))) // (2 * abs(((prior)::HUGEINT)))))) % 10)::VARCHAR || '%' END) AS mom_text
FROM j ORDER BY 1
