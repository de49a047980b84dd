WITH a AS (
  SELECT c.customer_state AS state, sum(i.price + i.freight_value) AS rev
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id GROUP BY 1),
w AS (SELECT state, rev, row_number() OVER (ORDER BY rev DESC, state) AS rank,
        sum(rev) OVER (ORDER BY rev DESC, state ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum, sum(rev) OVER () AS total FROM a)
SELECT state, round(rev, 2)::DOUBLE AS revenue, (CASE WHEN ((total * 100)) IS NULL OR ((total * 100)) = 0 THEN NULL ELSE (sign((((rev * 100))::HUGEINT)) * sign((((total * 100))::HUGEINT)) * ((20000 * abs((((rev * 100))::HUGEINT)) + abs((((total * 100))::HUGEINT))) // (2 * abs((((total * 100))::HUGEINT)))))::DOUBLE / 100 END) AS share_pct, rank::INTEGER AS rank,
  (CASE WHEN ((total * 100)) IS NULL OR ((total * 100)) = 0 THEN NULL ELSE (sign((((cum * 100))::HUGEINT)) * sign((((total * 100))::HUGEINT)) * ((20000 * abs((((cum * 100))::HUGEINT)) + abs((((total * 100))::HUGEINT))) // (2 * abs((((total * 100))::HUGEINT)))))::DOUBLE / 100 END) AS cumulative_share_pct, rev * 100 < total AS below_threshold
FROM w
