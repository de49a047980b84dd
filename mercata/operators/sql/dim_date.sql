WITH b AS (SELECT min(order_purchase_timestamp)::DATE AS lo, max(order_purchase_timestamp)::DATE AS hi FROM shop_orders),
d AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM b)
SELECT date, year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter, month(date)::INTEGER AS month,
  strftime(date, '%Y-%m') AS year_month, dayname(date) AS weekday FROM d
