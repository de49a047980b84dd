SELECT 'review_rows' AS metric, count(*)::DOUBLE AS value FROM order_reviews UNION ALL
SELECT 'orders', count(DISTINCT order_id)::DOUBLE FROM order_reviews UNION ALL
SELECT 'avg_score', (CASE WHEN (count(review_score)) = 0 THEN NULL ELSE sign(sum(review_score)) * ((200 * ((abs(sum(review_score)))::HUGEINT) + ((count(review_score))::HUGEINT)) // (2 * ((count(review_score))::HUGEINT)))::DOUBLE / 100 END) FROM order_reviews
