WITH r AS (
  SELECT review_score, (epoch(strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S'))
     - epoch(strptime(review_creation_date, '%Y-%m-%d %H:%M:%S')))::BIGINT AS s FROM order_reviews)
SELECT review_score AS score, count(*)::BIGINT AS review_rows, count(s)::BIGINT AS answered_rows,
  count(*) FILTER (WHERE s < 0)::BIGINT AS answered_before_creation,
  (CASE WHEN count(s) = 0 THEN NULL ELSE sign(sum(s)) * ((200 * (abs(sum(s))::HUGEINT) + 3600 * (count(s)::HUGEINT))
     // (2 * 3600 * (count(s)::HUGEINT)))::DOUBLE / 100 END) AS avg_response_hours
FROM r GROUP BY 1 ORDER BY 1 DESC NULLS LAST
