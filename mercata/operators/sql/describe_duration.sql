SELECT 'delay' AS measure, 'all' AS population, count(delay)::BIGINT AS count, avg(delay)::DOUBLE AS mean, CASE WHEN count(delay) >= 2 THEN stddev_samp(delay::DOUBLE) END AS std, min(delay)::DOUBLE AS min, quantile_cont(delay::DOUBLE, 0.25) AS q25, quantile_cont(delay::DOUBLE, 0.5) AS q50, quantile_cont(delay::DOUBLE, 0.75) AS q75, max(delay)::DOUBLE AS max FROM (SELECT *, (epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date))::BIGINT AS delay, (epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp))::BIGINT AS lead_time FROM shop_orders) x
UNION ALL
SELECT 'lead_time' AS measure, 'all' AS population, count(lead_time)::BIGINT AS count, avg(lead_time)::DOUBLE AS mean, CASE WHEN count(lead_time) >= 2 THEN stddev_samp(lead_time::DOUBLE) END AS std, min(lead_time)::DOUBLE AS min, quantile_cont(lead_time::DOUBLE, 0.25) AS q25, quantile_cont(lead_time::DOUBLE, 0.5) AS q50, quantile_cont(lead_time::DOUBLE, 0.75) AS q75, max(lead_time)::DOUBLE AS max FROM (SELECT *, (epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date))::BIGINT AS delay, (epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp))::BIGINT AS lead_time FROM shop_orders) x
UNION ALL
SELECT 'delay' AS measure, 'delivered' AS population, count(delay)::BIGINT AS count, avg(delay)::DOUBLE AS mean, CASE WHEN count(delay) >= 2 THEN stddev_samp(delay::DOUBLE) END AS std, min(delay)::DOUBLE AS min, quantile_cont(delay::DOUBLE, 0.25) AS q25, quantile_cont(delay::DOUBLE, 0.5) AS q50, quantile_cont(delay::DOUBLE, 0.75) AS q75, max(delay)::DOUBLE AS max FROM (SELECT *, (epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date))::BIGINT AS delay, (epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp))::BIGINT AS lead_time FROM shop_orders) x WHERE order_status = 'delivered'
UNION ALL
SELECT 'lead_time' AS measure, 'delivered' AS population, count(lead_time)::BIGINT AS count, avg(lead_time)::DOUBLE AS mean, CASE WHEN count(lead_time) >= 2 THEN stddev_samp(lead_time::DOUBLE) END AS std, min(lead_time)::DOUBLE AS min, quantile_cont(lead_time::DOUBLE, 0.25) AS q25, quantile_cont(lead_time::DOUBLE, 0.5) AS q50, quantile_cont(lead_time::DOUBLE, 0.75) AS q75, max(lead_time)::DOUBLE AS max FROM (SELECT *, (epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date))::BIGINT AS delay, (epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp))::BIGINT AS lead_time FROM shop_orders) x WHERE order_status = 'delivered'
