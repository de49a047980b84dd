WITH pay AS (SELECT order_id, sum(payment_value) AS sales FROM order_payments GROUP BY 1),
m AS (SELECT c.customer_city AS city, c.customer_state AS state, date_trunc('month', o.order_purchase_timestamp)::DATE AS month,
        coalesce(sum(pay.sales), 0) AS sales
      FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id LEFT JOIN pay ON o.order_id = pay.order_id
      GROUP BY 1, 2, 3),
j AS (SELECT m.*, p.sales AS prior FROM m LEFT JOIN m p
      ON p.city = m.city AND p.state = m.state AND p.month + INTERVAL 1 MONTH = m.month)
SELECT city, state, month, round(sales, 2)::DOUBLE AS sales, round(prior, 2)::DOUBLE AS prior_sales, round(sales - prior, 2)::DOUBLE AS variance,
  (CASE WHEN ((prior * 100)) IS NULL OR ((prior * 100)) = 0 THEN NULL ELSE (sign(((((sales - prior) * 100))::HUGEINT)) * sign((((prior * 100))::HUGEINT)) * ((20000 * abs(((((sales - prior) * 100))::HUGEINT)) + abs((((prior * 100))::HUGEINT))) // (2 * abs((((prior * 100))::HUGEINT)))))::DOUBLE / 100 END) AS mom_pct
FROM j
