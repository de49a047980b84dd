SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
  p.product_category_name, t.product_category_name_english
FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
