WITH o AS (
  SELECT customer_unique_id, order_id, order_purchase_timestamp AS bought, customer_state AS state,
    trim(regexp_replace(strip_accents(lower(customer_city)), '\s+', ' ', 'g')) AS city
  FROM shop_orders JOIN customers USING (customer_id)),
moves AS (
  SELECT *, CASE WHEN lag(order_id) OVER w IS NULL OR lag(city) OVER w <> city OR lag(state) OVER w <> state THEN 1 ELSE 0 END AS moved
  FROM o WINDOW w AS (PARTITION BY customer_unique_id ORDER BY bought, order_id)),
numbered AS (SELECT *, sum(moved) OVER (PARTITION BY customer_unique_id ORDER BY bought, order_id) AS stay FROM moves),
stays AS (
  SELECT customer_unique_id, stay::INT AS stay, any_value(city) AS city, any_value(state) AS state, min(bought) AS valid_from, count(*) AS orders
  FROM numbered GROUP BY customer_unique_id, stay)
SELECT customer_unique_id, stay, city, state, valid_from,
  lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY stay) AS valid_to, orders
FROM stays
