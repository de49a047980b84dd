WITH p AS (
  SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS month, y.payment_type, y.payment_value
  FROM order_payments y JOIN shop_orders o ON y.order_id = o.order_id),
m AS (SELECT month, payment_type, sum(payment_value) AS v FROM p GROUP BY 1, 2
      UNION ALL SELECT NULL::DATE, payment_type, sum(payment_value) FROM p GROUP BY 2),
w AS (SELECT *, sum(v) OVER (PARTITION BY month) AS total FROM m)
SELECT month, payment_type, round(v, 2)::DOUBLE AS value, (CASE WHEN ((total * 100)) IS NULL OR ((total * 100)) = 0 THEN NULL ELSE (sign((((v * 100))::HUGEINT)) * sign((((total * 100))::HUGEINT)) * ((20000 * abs((((v * 100))::HUGEINT)) + abs((((total * 100))::HUGEINT))) // (2 * abs((((total * 100))::HUGEINT)))))::DOUBLE / 100 END) AS share_pct FROM w
