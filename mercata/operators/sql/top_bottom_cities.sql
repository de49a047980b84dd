WITH pay AS (SELECT order_id, sum(payment_value) AS sales FROM order_payments GROUP BY 1),
agg AS (SELECT c.customer_city AS city, c.customer_state AS state, round(coalesce(sum(pay.sales), 0), 2)::DOUBLE AS sales
        FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id LEFT JOIN pay ON o.order_id = pay.order_id
        GROUP BY 1, 2),
ranked AS (
  SELECT 'top' AS side, row_number() OVER (ORDER BY sales DESC NULLS LAST, city, state) AS rank, * FROM agg
  UNION ALL
  SELECT 'bottom', row_number() OVER (ORDER BY sales ASC NULLS LAST, city, state), * FROM agg)
SELECT side, rank::INTEGER AS rank, city, state, sales FROM ranked WHERE rank <= 5
