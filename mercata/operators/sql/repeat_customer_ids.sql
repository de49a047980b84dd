SELECT customer_unique_id, count(DISTINCT customer_id)::BIGINT AS customer_ids FROM customers
GROUP BY 1 HAVING count(DISTINCT customer_id) > 1 ORDER BY customer_ids DESC, customer_unique_id ASC NULLS LAST LIMIT 20
