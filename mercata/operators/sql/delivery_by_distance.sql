WITH pts AS (
  SELECT DISTINCT geolocation_zip_code_prefix AS prefix, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocations
  WHERE geolocation_lat BETWEEN -34.0 AND 6.0 AND geolocation_lng BETWEEN -74.0 AND -28.0),
cz AS (SELECT prefix, avg(lat) AS lat, avg(lng) AS lng FROM pts GROUP BY 1),
d AS (SELECT order_id, customer_id, CAST(trunc(((epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp))::BIGINT) / 86400.0) AS BIGINT) AS days,
        order_delivered_customer_date > order_estimated_delivery_date AS late
      FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
s AS (
  SELECT d.days, d.late, 2 * 6371.0 * asin(sqrt(pow(sin(radians(c.lat - s.lat) / 2), 2)
        + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lng - s.lng) / 2), 2))) AS km
  FROM (SELECT DISTINCT order_id, seller_id FROM order_items) p JOIN d ON p.order_id = d.order_id
  LEFT JOIN customers cu ON d.customer_id = cu.customer_id LEFT JOIN cz c ON cu.customer_zip_code_prefix = c.prefix
  LEFT JOIN sellers se ON p.seller_id = se.seller_id LEFT JOIN cz s ON se.seller_zip_code_prefix = s.prefix),
b AS (SELECT *, CASE WHEN km IS NULL THEN NULL WHEN km < 50 THEN 0 WHEN km < 200 THEN 50 WHEN km < 500 THEN 200 WHEN km < 1000 THEN 500 ELSE 1000 END AS min_km FROM s)
SELECT min_km::INTEGER AS min_km,
  (CASE min_km WHEN 0 THEN 50 WHEN 50 THEN 200 WHEN 200 THEN 500 WHEN 500 THEN 1000 END)::INTEGER AS max_km,
  count(*)::BIGINT AS shipments, round(avg(km), 2)::DOUBLE AS avg_distance_km,
  (CASE WHEN (count(days)) = 0 THEN NULL ELSE sign(sum(days)) * ((200 * ((abs(sum(days)))::HUGEINT) + ((count(days))::HUGEINT)) // (2 * ((count(days))::HUGEINT)))::DOUBLE / 100 END) AS avg_delivery_days, (CASE WHEN (count(*)) = 0 THEN NULL ELSE ((20000 * ((count(*) FILTER (WHERE late))::HUGEINT) + ((count(*))::HUGEINT)) // (2 * ((count(*))::HUGEINT)))::DOUBLE / 100 END) AS late_rate_pct
FROM b GROUP BY min_km ORDER BY min_km NULLS LAST
