WITH r AS (
  SELECT order_id, count(DISTINCT review_id) AS review_count, (CASE WHEN (count(review_score)) = 0 THEN NULL ELSE sign(sum(review_score)) * ((200 * ((abs(sum(review_score)))::HUGEINT) + ((count(review_score))::HUGEINT)) // (2 * ((count(review_score))::HUGEINT)))::DOUBLE / 100 END) AS avg_review_score
  FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1)
SELECT o.order_id, o.order_status, o.order_purchase_timestamp, o.order_estimated_delivery_date, o.order_delivered_customer_date,
  CAST(trunc(((epoch(o.order_delivered_customer_date) - epoch(o.order_estimated_delivery_date))::BIGINT) / 86400.0) AS BIGINT)::INTEGER AS delay_days,
  coalesce(r.review_count, 0)::BIGINT AS review_count, r.avg_review_score
FROM shop_orders o LEFT JOIN r ON o.order_id = r.order_id
