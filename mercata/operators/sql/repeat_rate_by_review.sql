WITH bo AS (
  SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id),
b AS (SELECT customer_unique_id, count(DISTINCT order_id) AS n,
        arg_min(order_id, (order_purchase_timestamp, order_id)) AS first_order FROM bo GROUP BY 1),
r AS (SELECT order_id, review_score, row_number() OVER (PARTITION BY order_id ORDER BY
        strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') DESC, strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST,
        review_id DESC) AS k FROM order_reviews),
j AS (SELECT CASE WHEN r.review_score = 5 THEN '5' WHEN r.review_score = 4 THEN '4' WHEN r.review_score IS NOT NULL THEN '3 or below' END AS score_band, b.n
      FROM b JOIN r ON b.first_order = r.order_id AND r.k = 1 WHERE b.n > 0)
SELECT score_band, count(*)::BIGINT AS buyers, count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_buyers,
  (CASE WHEN (count(*)) = 0 THEN NULL ELSE ((20000 * ((count(*) FILTER (WHERE n >= 2))::HUGEINT) + ((count(*))::HUGEINT)) // (2 * ((count(*))::HUGEINT)))::DOUBLE / 100 END) AS repeat_rate_pct
FROM j WHERE score_band IS NOT NULL GROUP BY 1
