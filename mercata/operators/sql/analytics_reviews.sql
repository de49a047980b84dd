SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
  strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS review_creation_date,
  strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') AS review_answer_timestamp
FROM order_reviews
