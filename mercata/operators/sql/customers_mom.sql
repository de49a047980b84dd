WITH m AS (
  SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS month, count(DISTINCT c.customer_unique_id) AS customers
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1 HAVING count(DISTINCT c.customer_unique_id) > 0),
j AS (SELECT m.month, m.customers, p.customers AS prior FROM m LEFT JOIN m p ON p.month + INTERVAL 1 MONTH = m.month)
SELECT month, customers::BIGINT AS customers, prior::BIGINT AS prior_customers,
  (CASE WHEN (prior) IS NULL OR (prior) = 0 THEN NULL ELSE (sign((((customers - prior))::HUGEINT)) * sign(((prior)::HUGEINT)) * ((20000 * abs((((customers - prior))::HUGEINT)) + abs(((prior)::HUGEINT))) // (2 * abs(((prior)::HUGEINT)))))::DOUBLE / 100 END) AS mom_pct, (CASE WHEN (prior) IS NULL OR (prior) = 0 THEN NULL ELSE (CASE WHEN (sign((((customers - prior))::HUGEINT)) * sign(((prior)::HUGEINT)) * ((2000 * abs((((customers - prior))::HUGEINT)) + abs(((prior)::HUGEINT))) // (2 * abs(((prior)::HUGEINT))))) >= 0 THEN '+' ELSE '-' END) || (abs((sign((((customers - prior))::HUGEINT)) * sign(((prior)::HUGEINT)) * ((2000 * abs((((customers - prior))::HUGEINT)) + abs(((prior)::HUGEINT))) // (2 * abs(((prior)::HUGEINT)))))) // 10)::VARCHAR || '.' || (abs((sign((((customers - prior))::HUGEINT)) * sign(((prior)::HUGEINT)) * ((2000 * abs((((customers - prior))::HUGEINT)) + abs(((prior)::HUGEINT))) // (2 * abs(((prior)::HUGEINT)))))) % 10)::VARCHAR || '%' END) AS mom_text
FROM j ORDER BY 1
