WITH pay AS (SELECT order_id, sum(payment_value) AS sales FROM order_payments GROUP BY 1),
f AS (
  SELECT o.*, pay.sales, c.customer_unique_id, (epoch(o.order_delivered_customer_date) - epoch(o.order_estimated_delivery_date))::BIGINT AS delay
  FROM shop_orders o LEFT JOIN pay ON o.order_id = pay.order_id LEFT JOIN customers c ON o.customer_id = c.customer_id),
agg AS (
  SELECT date_trunc('month', order_purchase_timestamp)::DATE AS period, sum(sales) AS s,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS customers
  FROM f WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
p AS (SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period FROM agg)
SELECT p.period, round(coalesce(agg.s, 0), 2)::DOUBLE AS sales, coalesce(agg.orders, 0)::BIGINT AS orders,
  coalesce(agg.customers, 0)::BIGINT AS customers
FROM p LEFT JOIN agg ON p.period = agg.period ORDER BY 1
