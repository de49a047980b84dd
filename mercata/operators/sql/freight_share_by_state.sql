WITH a AS (
  SELECT c.customer_state AS state, sum(i.price) AS p, sum(i.freight_value) AS f
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id GROUP BY 1)
SELECT state, round(p, 2)::DOUBLE AS product_value, round(f, 2)::DOUBLE AS freight_value, (CASE WHEN (((p + f) * 100)) IS NULL OR (((p + f) * 100)) = 0 THEN NULL ELSE (sign((((f * 100))::HUGEINT)) * sign(((((p + f) * 100))::HUGEINT)) * ((20000 * abs((((f * 100))::HUGEINT)) + abs(((((p + f) * 100))::HUGEINT))) // (2 * abs(((((p + f) * 100))::HUGEINT)))))::DOUBLE / 100 END) AS freight_share_pct
FROM a ORDER BY freight_share_pct DESC NULLS LAST, state
