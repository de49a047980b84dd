SELECT i.order_id, i.order_item_id, i.product_id, t.product_category_name_english, i.price, r.review_id, r.review_score
FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
LEFT JOIN order_reviews r ON i.order_id = r.order_id
