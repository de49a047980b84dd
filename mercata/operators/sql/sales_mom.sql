WITH pay AS (SELECT order_id, sum(payment_value) AS sales FROM order_payments GROUP BY 1),
f AS (
  SELECT o.*, pay.sales, c.customer_unique_id, (epoch(o.order_delivered_customer_date) - epoch(o.order_estimated_delivery_date))::BIGINT AS delay
  FROM shop_orders o LEFT JOIN pay ON o.order_id = pay.order_id LEFT JOIN customers c ON o.customer_id = c.customer_id),
m AS (SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, coalesce(sum(sales), 0) AS sales
      FROM f WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
j AS (SELECT m.month, m.sales, p.sales AS prior FROM m LEFT JOIN m p ON p.month + INTERVAL 1 MONTH = m.month)
SELECT month, round(sales, 2)::DOUBLE AS sales, round(prior, 2)::DOUBLE AS prior_sales, round(sales - prior, 2)::DOUBLE AS variance,
  (CASE WHEN ((prior * 100)) IS NULL OR ((prior * 100)) = 0 THEN NULL ELSE (sign(((((sales - prior) * 100))::HUGEINT)) * sign((((prior * 100))::HUGEINT)) * ((20000 * abs(((((sales - prior) * 100))::HUGEINT)) + abs((((prior * 100))::HUGEINT))) // (2 * abs((((prior * 100))::HUGEINT)))))::DOUBLE / 100 END) AS mom_pct,
  (CASE WHEN ((prior * 100)) IS NULL OR ((prior * 100)) = 0 THEN NULL ELSE (CASE WHEN (sign(((((sales - prior) * 100))::HUGEINT)) * sign((((prior * 100))::HUGEINT)) * ((2000 * abs(((((sales - prior) * 100))::HUGEINT)) + abs((((prior * 100))::HUGEINT))) // (2 * abs((((prior * 100))::HUGEINT))))) >= 0 THEN '+' ELSE '-' END) || (abs((sign(((((sales - prior) * 100))::HUGEINT)) * sign((((prior * 100))::HUGEINT)) * ((2000 * abs(((((sales - prior) * 100))::HUGEINT)) + abs((((prior * 100))::HUGEINT))) // (2 * abs((((prior * 100))::HUGEINT)))))) // 10)::VARCHAR || '.' || (abs((sign(((((sales - prior) * 100))::HUGEINT)) * sign((((prior * 100))::HUGEINT)) * ((2000 * abs(((((sales - prior) * 100))::HUGEINT)) + abs((((prior * 100))::HUGEINT))) // (2 * abs((((prior * 100))::HUGEINT)))))) % 10)::VARCHAR || '%' END) AS mom_text
FROM j ORDER BY 1
