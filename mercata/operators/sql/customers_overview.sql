SELECT 'customer_ids' AS metric, count(DISTINCT customer_id)::BIGINT AS value FROM customers UNION ALL
SELECT 'unique_customers', count(DISTINCT customer_unique_id)::BIGINT FROM customers UNION ALL
SELECT 'states', count(DISTINCT customer_state)::BIGINT FROM customers UNION ALL
SELECT 'cities', count(DISTINCT customer_city)::BIGINT FROM customers
