WITH items AS (SELECT order_id, sum(price + freight_value)::DECIMAL(22, 2) AS item_total FROM order_items GROUP BY order_id),
paid AS (SELECT order_id, sum(payment_value)::DECIMAL(22, 2) AS payment_total FROM order_payments GROUP BY order_id),
ids AS (SELECT order_id FROM shop_orders UNION SELECT order_id FROM order_items UNION SELECT order_id FROM order_payments)
SELECT order_id, order_status, item_total, payment_total,
  (coalesce(payment_total, 0) - coalesce(item_total, 0))::DECIMAL(22, 2) AS difference,
  CASE WHEN o.order_id IS NULL THEN 'unknown order' WHEN item_total IS NULL THEN 'no items' WHEN payment_total IS NULL THEN 'no payments'
    WHEN payment_total > item_total THEN 'overpaid' ELSE 'underpaid' END AS reason
FROM ids LEFT JOIN shop_orders o USING (order_id) LEFT JOIN items USING (order_id) LEFT JOIN paid USING (order_id)
WHERE NOT (o.order_id IS NOT NULL AND item_total IS NOT NULL AND payment_total IS NOT NULL AND item_total = payment_total)
