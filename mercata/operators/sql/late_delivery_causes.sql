WITH limits AS (SELECT order_id, max(shipping_limit_date) AS last_limit FROM order_items GROUP BY order_id),
late AS (
  SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month,
    CASE WHEN order_delivered_carrier_date > last_limit THEN 'seller' WHEN order_delivered_carrier_date <= last_limit THEN 'carrier'
      ELSE 'unknown' END AS cause,
    date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) AS seconds
  FROM shop_orders LEFT JOIN limits USING (order_id)
  WHERE order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date)
SELECT month, cause, count(*) AS late_orders,
  round((100 * count(*) / sum(count(*)) OVER (PARTITION BY month))::DECIMAL(18, 9), 2)::DOUBLE AS share_pct,
  round((sum(seconds) / (count(*) * 86400))::DECIMAL(18, 9), 2)::DOUBLE AS avg_late_days
FROM late GROUP BY month, cause
