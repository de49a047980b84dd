WITH p AS (
  SELECT y.order_id, y.payment_type, CASE WHEN y.payment_installments <= 1 THEN 'single' WHEN y.payment_installments > 1 THEN 'multiple' END AS inst,
    o.order_status = 'delivered' AS d
  FROM order_payments y JOIN shop_orders o ON y.order_id = o.order_id),
l AS (SELECT 'payment_type' AS dimension, payment_type AS value, order_id, d FROM p
      UNION ALL SELECT 'installments', inst, order_id, d FROM p)
SELECT dimension, value, count(DISTINCT order_id)::BIGINT AS orders,
  count(DISTINCT CASE WHEN d THEN order_id END)::BIGINT AS delivered_orders,
  (CASE WHEN (count(DISTINCT order_id)) = 0 THEN NULL ELSE ((20000 * ((count(DISTINCT CASE WHEN d THEN order_id END))::HUGEINT) + ((count(DISTINCT order_id))::HUGEINT)) // (2 * ((count(DISTINCT order_id))::HUGEINT)))::DOUBLE / 100 END) AS delivered_pct
FROM l WHERE value IS NOT NULL GROUP BY 1, 2
