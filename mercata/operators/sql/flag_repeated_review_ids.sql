SELECT review_id, order_id, review_score,
  coalesce(count(*) OVER (PARTITION BY review_id) > 1, false) AS is_repeated FROM order_reviews
