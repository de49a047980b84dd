SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(order_item_id)::BIGINT AS count, avg(order_item_id)::DOUBLE AS mean, CASE WHEN count(order_item_id) >= 2 THEN stddev_samp(order_item_id::DOUBLE) END AS std, min(order_item_id)::DOUBLE AS min, quantile_cont(order_item_id::DOUBLE, 0.25) AS q25, quantile_cont(order_item_id::DOUBLE, 0.5) AS q50, quantile_cont(order_item_id::DOUBLE, 0.75) AS q75, max(order_item_id)::DOUBLE AS max FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, count(price)::BIGINT AS count, avg(price)::DOUBLE AS mean, CASE WHEN count(price) >= 2 THEN stddev_samp(price::DOUBLE) END AS std, min(price)::DOUBLE AS min, quantile_cont(price::DOUBLE, 0.25) AS q25, quantile_cont(price::DOUBLE, 0.5) AS q50, quantile_cont(price::DOUBLE, 0.75) AS q75, max(price)::DOUBLE AS max FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count(freight_value)::BIGINT AS count, avg(freight_value)::DOUBLE AS mean, CASE WHEN count(freight_value) >= 2 THEN stddev_samp(freight_value::DOUBLE) END AS std, min(freight_value)::DOUBLE AS min, quantile_cont(freight_value::DOUBLE, 0.25) AS q25, quantile_cont(freight_value::DOUBLE, 0.5) AS q50, quantile_cont(freight_value::DOUBLE, 0.75) AS q75, max(freight_value)::DOUBLE AS max FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, count(payment_sequential)::BIGINT AS count, avg(payment_sequential)::DOUBLE AS mean, CASE WHEN count(payment_sequential) >= 2 THEN stddev_samp(payment_sequential::DOUBLE) END AS std, min(payment_sequential)::DOUBLE AS min, quantile_cont(payment_sequential::DOUBLE, 0.25) AS q25, quantile_cont(payment_sequential::DOUBLE, 0.5) AS q50, quantile_cont(payment_sequential::DOUBLE, 0.75) AS q75, max(payment_sequential)::DOUBLE AS max FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, count(payment_installments)::BIGINT AS count, avg(payment_installments)::DOUBLE AS mean, CASE WHEN count(payment_installments) >= 2 THEN stddev_samp(payment_installments::DOUBLE) END AS std, min(payment_installments)::DOUBLE AS min, quantile_cont(payment_installments::DOUBLE, 0.25) AS q25, quantile_cont(payment_installments::DOUBLE, 0.5) AS q50, quantile_cont(payment_installments::DOUBLE, 0.75) AS q75, max(payment_installments)::DOUBLE AS max FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count(payment_value)::BIGINT AS count, avg(payment_value)::DOUBLE AS mean, CASE WHEN count(payment_value) >= 2 THEN stddev_samp(payment_value::DOUBLE) END AS std, min(payment_value)::DOUBLE AS min, quantile_cont(payment_value::DOUBLE, 0.25) AS q25, quantile_cont(payment_value::DOUBLE, 0.5) AS q50, quantile_cont(payment_value::DOUBLE, 0.75) AS q75, max(payment_value)::DOUBLE AS max FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, count(review_score)::BIGINT AS count, avg(review_score)::DOUBLE AS mean, CASE WHEN count(review_score) >= 2 THEN stddev_samp(review_score::DOUBLE) END AS std, min(review_score)::DOUBLE AS min, quantile_cont(review_score::DOUBLE, 0.25) AS q25, quantile_cont(review_score::DOUBLE, 0.5) AS q50, quantile_cont(review_score::DOUBLE, 0.75) AS q75, max(review_score)::DOUBLE AS max FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, count(product_name_lenght)::BIGINT AS count, avg(product_name_lenght)::DOUBLE AS mean, CASE WHEN count(product_name_lenght) >= 2 THEN stddev_samp(product_name_lenght::DOUBLE) END AS std, min(product_name_lenght)::DOUBLE AS min, quantile_cont(product_name_lenght::DOUBLE, 0.25) AS q25, quantile_cont(product_name_lenght::DOUBLE, 0.5) AS q50, quantile_cont(product_name_lenght::DOUBLE, 0.75) AS q75, max(product_name_lenght)::DOUBLE AS max FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, count(product_description_lenght)::BIGINT AS count, avg(product_description_lenght)::DOUBLE AS mean, CASE WHEN count(product_description_lenght) >= 2 THEN stddev_samp(product_description_lenght::DOUBLE) END AS std, min(product_description_lenght)::DOUBLE AS min, quantile_cont(product_description_lenght::DOUBLE, 0.25) AS q25, quantile_cont(product_description_lenght::DOUBLE, 0.5) AS q50, quantile_cont(product_description_lenght::DOUBLE, 0.75) AS q75, max(product_description_lenght)::DOUBLE AS max FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, count(product_photos_qty)::BIGINT AS count, avg(product_photos_qty)::DOUBLE AS mean, CASE WHEN count(product_photos_qty) >= 2 THEN stddev_samp(product_photos_qty::DOUBLE) END AS std, min(product_photos_qty)::DOUBLE AS min, quantile_cont(product_photos_qty::DOUBLE, 0.25) AS q25, quantile_cont(product_photos_qty::DOUBLE, 0.5) AS q50, quantile_cont(product_photos_qty::DOUBLE, 0.75) AS q75, max(product_photos_qty)::DOUBLE AS max FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, count(product_weight_g)::BIGINT AS count, avg(product_weight_g)::DOUBLE AS mean, CASE WHEN count(product_weight_g) >= 2 THEN stddev_samp(product_weight_g::DOUBLE) END AS std, min(product_weight_g)::DOUBLE AS min, quantile_cont(product_weight_g::DOUBLE, 0.25) AS q25, quantile_cont(product_weight_g::DOUBLE, 0.5) AS q50, quantile_cont(product_weight_g::DOUBLE, 0.75) AS q75, max(product_weight_g)::DOUBLE AS max FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, count(product_length_cm)::BIGINT AS count, avg(product_length_cm)::DOUBLE AS mean, CASE WHEN count(product_length_cm) >= 2 THEN stddev_samp(product_length_cm::DOUBLE) END AS std, min(product_length_cm)::DOUBLE AS min, quantile_cont(product_length_cm::DOUBLE, 0.25) AS q25, quantile_cont(product_length_cm::DOUBLE, 0.5) AS q50, quantile_cont(product_length_cm::DOUBLE, 0.75) AS q75, max(product_length_cm)::DOUBLE AS max FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, count(product_height_cm)::BIGINT AS count, avg(product_height_cm)::DOUBLE AS mean, CASE WHEN count(product_height_cm) >= 2 THEN stddev_samp(product_height_cm::DOUBLE) END AS std, min(product_height_cm)::DOUBLE AS min, quantile_cont(product_height_cm::DOUBLE, 0.25) AS q25, quantile_cont(product_height_cm::DOUBLE, 0.5) AS q50, quantile_cont(product_height_cm::DOUBLE, 0.75) AS q75, max(product_height_cm)::DOUBLE AS max FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, count(product_width_cm)::BIGINT AS count, avg(product_width_cm)::DOUBLE AS mean, CASE WHEN count(product_width_cm) >= 2 THEN stddev_samp(product_width_cm::DOUBLE) END AS std, min(product_width_cm)::DOUBLE AS min, quantile_cont(product_width_cm::DOUBLE, 0.25) AS q25, quantile_cont(product_width_cm::DOUBLE, 0.5) AS q50, quantile_cont(product_width_cm::DOUBLE, 0.75) AS q75, max(product_width_cm)::DOUBLE AS max FROM products
UNION ALL
SELECT 'geolocations' AS table_name, 'geolocation_lat' AS column_name, count(geolocation_lat)::BIGINT AS count, avg(geolocation_lat)::DOUBLE AS mean, CASE WHEN count(geolocation_lat) >= 2 THEN stddev_samp(geolocation_lat::DOUBLE) END AS std, min(geolocation_lat)::DOUBLE AS min, quantile_cont(geolocation_lat::DOUBLE, 0.25) AS q25, quantile_cont(geolocation_lat::DOUBLE, 0.5) AS q50, quantile_cont(geolocation_lat::DOUBLE, 0.75) AS q75, max(geolocation_lat)::DOUBLE AS max FROM geolocations
UNION ALL
SELECT 'geolocations' AS table_name, 'geolocation_lng' AS column_name, count(geolocation_lng)::BIGINT AS count, avg(geolocation_lng)::DOUBLE AS mean, CASE WHEN count(geolocation_lng) >= 2 THEN stddev_samp(geolocation_lng::DOUBLE) END AS std, min(geolocation_lng)::DOUBLE AS min, quantile_cont(geolocation_lng::DOUBLE, 0.25) AS q25, quantile_cont(geolocation_lng::DOUBLE, 0.5) AS q50, quantile_cont(geolocation_lng::DOUBLE, 0.75) AS q75, max(geolocation_lng)::DOUBLE AS max FROM geolocations
