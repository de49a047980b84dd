WITH b AS (
  SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id GROUP BY 1)
SELECT count(*)::BIGINT AS buyers, count(*) FILTER (WHERE n = 1)::BIGINT AS one_time_buyers,
  count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_buyers,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE ((20000 * ((count(*) FILTER (WHERE n = 1))::HUGEINT) + ((count(*))::HUGEINT)) // (2 * ((count(*))::HUGEINT)))::DOUBLE / 100 END) AS one_time_pct, (CASE WHEN (count(*)) = 0 THEN NULL ELSE ((20000 * ((count(*) FILTER (WHERE n >= 2))::HUGEINT) + ((count(*))::HUGEINT)) // (2 * ((count(*))::HUGEINT)))::DOUBLE / 100 END) AS repeat_pct
FROM b WHERE n > 0
