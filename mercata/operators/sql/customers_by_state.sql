SELECT c.customer_state AS state, count(DISTINCT c.customer_id)::BIGINT AS total_customers,
  count(DISTINCT CASE WHEN o.customer_id IS NOT NULL THEN c.customer_id END)::BIGINT AS customers_with_orders
FROM customers c LEFT JOIN (SELECT DISTINCT customer_id FROM shop_orders) o ON c.customer_id = o.customer_id
GROUP BY 1 ORDER BY total_customers DESC, state ASC
