WITH active AS (
  SELECT DISTINCT c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp)::DATE AS month
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL),
f AS (SELECT month, min(month) OVER (PARTITION BY person) AS cohort_month FROM active),
agg AS (
  SELECT cohort_month, (date_diff('month', cohort_month, month))::INTEGER AS months_since_first, count(*) AS customers
  FROM f GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since_first, a.customers::BIGINT AS customers, s.customers::BIGINT AS cohort_size,
  ((20000 * (a.customers)::HUGEINT + s.customers) // (2 * s.customers))::DOUBLE / 100 AS retention_pct
FROM agg a JOIN agg s ON a.cohort_month = s.cohort_month AND s.months_since_first = 0
ORDER BY 1, 2
