WITH paid AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
buyers AS (
  SELECT customer_unique_id,
    ((SELECT max(order_purchase_timestamp)::DATE FROM shop_orders) - max(order_purchase_timestamp)::DATE)::INT AS recency_days,
    count(DISTINCT order_id) AS orders, coalesce(sum(paid), 0)::DECIMAL(22, 2) AS spent
  FROM shop_orders JOIN customers USING (customer_id) LEFT JOIN paid USING (order_id)
  GROUP BY customer_unique_id)
SELECT *,
  (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
  (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
  (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS money_score
FROM buyers
