WITH counts AS (SELECT order_purchase_timestamp::DATE AS day, count(*) AS n FROM shop_orders GROUP BY day),
days AS (
  SELECT d::DATE AS day, coalesce(n, 0) AS orders
  FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS d FROM counts) LEFT JOIN counts ON day = d::DATE),
recent AS (
  SELECT *, count(*) OVER w AS n, avg(orders) OVER w AS mean, stddev_samp(orders) OVER w AS deviation
  FROM days WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, dayname(day) AS weekday, orders::BIGINT AS orders, round(mean::DECIMAL(18, 8), 2)::DOUBLE AS usual_orders
FROM recent WHERE n = 28 AND orders > mean + 3 * deviation
