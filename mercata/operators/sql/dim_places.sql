WITH points AS (SELECT DISTINCT * FROM geolocations),
rows_ AS (
  SELECT customer_zip_code_prefix AS prefix, customer_city AS city, customer_state AS state, 1 AS c, 0 AS s, 0 AS p FROM customers
  UNION ALL SELECT seller_zip_code_prefix, seller_city, seller_state, 0, 1, 0 FROM sellers
  UNION ALL SELECT geolocation_zip_code_prefix, geolocation_city, geolocation_state, 0, 0, 1 FROM points),
plain AS (SELECT * REPLACE (trim(regexp_replace(strip_accents(lower(city)), '\s+', ' ', 'g')) AS city) FROM rows_),
named AS (SELECT * REPLACE (trim(regexp_replace(city, '[-/] *' || lower(state) || '$', '')) AS city) FROM plain),
counted AS (SELECT prefix, city, state, count(*) AS n FROM named GROUP BY prefix, city, state),
top AS (SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY n DESC, city, state) = 1),
totals AS (SELECT prefix, sum(c)::BIGINT AS customers, sum(s)::BIGINT AS sellers, sum(p)::BIGINT AS points FROM rows_ GROUP BY prefix),
centres AS (
  SELECT geolocation_zip_code_prefix AS prefix, median(geolocation_lat) FILTER (isfinite(geolocation_lat)) AS lat,
    median(geolocation_lng) FILTER (isfinite(geolocation_lng)) AS lng
  FROM points GROUP BY geolocation_zip_code_prefix)
SELECT prefix AS zip_code_prefix, city, state, lat, lng, customers, sellers, points
FROM top JOIN totals USING (prefix) LEFT JOIN centres USING (prefix)
