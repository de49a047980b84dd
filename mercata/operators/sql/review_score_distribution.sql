SELECT review_score AS score, count(*)::BIGINT AS count,
  (CASE WHEN ((SELECT count(*) FROM order_reviews)) = 0 THEN NULL ELSE ((20000 * ((count(*))::HUGEINT) + (((SELECT count(*) FROM order_reviews))::HUGEINT)) // (2 * (((SELECT count(*) FROM order_reviews))::HUGEINT)))::DOUBLE / 100 END) AS pct
FROM order_reviews GROUP BY review_score ORDER BY score DESC NULLS LAST
