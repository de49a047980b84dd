SELECT order_id, count(*)::BIGINT AS review_count FROM order_reviews
GROUP BY 1 HAVING count(*) > 1 ORDER BY review_count DESC, order_id ASC NULLS LAST LIMIT 20
