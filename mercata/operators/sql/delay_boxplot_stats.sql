WITH d AS (
  SELECT *, (epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date))::BIGINT AS delay_s,
    (epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp))::BIGINT AS lead_s
  FROM shop_orders WHERE order_status = 'delivered'),
v AS (SELECT CAST(floor((delay_s) / 86400.0) AS BIGINT) AS v FROM d WHERE delay_s IS NOT NULL),
q AS (SELECT count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3 FROM v),
w AS (
  SELECT min(CASE WHEN v.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.v END)::DOUBLE AS lw,
    max(CASE WHEN v.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.v END)::DOUBLE AS uw
  FROM v CROSS JOIN q)
SELECT q.n::BIGINT AS count, q.q1::DOUBLE AS q1, q.med::DOUBLE AS median, q.q3::DOUBLE AS q3,
  (q.q3 - q.q1)::DOUBLE AS iqr, w.lw AS lower_whisker, w.uw AS upper_whisker,
  (SELECT count(*) FROM v WHERE v.v < w.lw OR v.v > w.uw)::BIGINT AS outliers
FROM q CROSS JOIN w
