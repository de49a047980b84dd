WITH days AS (
  SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY))::DATE AS day
  FROM shop_orders),
waiting AS (
  SELECT day, coalesce(order_delivered_carrier_date::DATE <= day, false) AS handed, coalesce(order_approved_at::DATE <= day, false) AS approved
  FROM days JOIN shop_orders ON order_purchase_timestamp::DATE <= day
  WHERE order_status NOT IN ('canceled', 'unavailable') AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)
    AND NOT coalesce(order_delivered_customer_date::DATE <= day, false))
SELECT day, count(*) FILTER (NOT handed AND NOT approved AND w.day IS NOT NULL) AS awaiting_approval,
  count(*) FILTER (NOT handed AND approved) AS awaiting_carrier, count(*) FILTER (handed) AS in_transit
FROM days LEFT JOIN waiting w USING (day) GROUP BY day
