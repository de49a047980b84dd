"""One job per report: read the tables under ``data_dir`` and run an operator.

Every job has the signature ``job(spark, data_dir) -> DataFrame``; the
DataFrame is lazy, so nothing runs until the caller collects or writes it.
Further keyword arguments go to the operator, such as ``s=Slicers(...)`` for
the dashboard measures.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mercata.operators import (baskets, business, customers, delivery, forecasts, insights, measures, model, products,
                               profile, quality, regions, reviews, timeseries)
from mercata.tables import Tables

Job = Callable[[SparkSession, str], DataFrame]


def _job(op: Callable[..., DataFrame], **params) -> Job:
    def run(spark: SparkSession, data_dir: str, **options) -> DataFrame:
        return op(Tables.from_parquet(spark, data_dir), **params, **options)

    run.__name__ = op.__name__
    run.__qualname__ = op.__name__
    run.__doc__ = op.__doc__
    run.__wrapped__ = op  # its signature names the options
    return run


# Star model and enrichments
dim_products = _job(model.dim_products)
fact_order_items = _job(model.fact_order_items)
analytics_reviews = _job(model.analytics_reviews)
dim_date = _job(model.dim_date)
enrich_items = _job(model.enrich_items)
enrich_item_reviews = _job(model.enrich_item_reviews)
sequence_weighted_value = _job(model.sequence_weighted_value)
calendar_parts = _job(model.calendar_parts)
delivery_durations = _job(model.delivery_durations)

# Product categories
top_categories_by_units = _job(products.top_categories_by_units)
bottom_categories_by_units = _job(products.bottom_categories_by_units)
top_categories_by_revenue = _job(products.top_categories_by_revenue)
bottom_categories_by_revenue = _job(products.bottom_categories_by_revenue)
categories_by_weighted_value = _job(products.categories_by_weighted_value)
category_performance = _job(products.category_performance)
category_concentration = _job(products.category_concentration)

# Profiling and overviews
table_preview = _job(profile.table_preview)
table_shape = _job(profile.table_shape)
column_info = _job(profile.column_info)
describe_numeric = _job(profile.describe_numeric)
describe_numeric_approx = _job(profile.describe_numeric_approx)
describe_categorical = _job(profile.describe_categorical)
describe_duration = _job(profile.describe_duration)
value_counts = _job(profile.value_counts)
orders_overview = _job(profile.orders_overview)
customers_overview = _job(profile.customers_overview)
products_overview = _job(profile.products_overview)
items_overview = _job(profile.items_overview)
reviews_overview = _job(profile.reviews_overview)

# Data quality
null_counts = _job(quality.null_counts_all)
duplicate_rows = _job(quality.duplicate_rows)
duplicate_keys = _job(quality.duplicate_keys)
key_uniqueness = _job(quality.key_uniqueness)
flag_repeated_review_ids = _job(quality.flag_repeated_review_ids)
flag_duplicate_geolocations = _job(quality.flag_duplicate_geolocations)
repeat_customer_ids = _job(quality.repeat_customer_ids)
multi_payment_orders = _job(quality.multi_payment_orders)
multi_payment_order_count = _job(quality.multi_payment_order_count)
multi_review_orders = _job(quality.multi_review_orders)
orphan_keys = _job(quality.orphan_keys)
key_coverage = _job(quality.key_coverage)
join_cardinality = _job(quality.join_cardinality)

# Regions and time
customers_by_state = _job(regions.customers_by_state)
top_states_by_orders = _job(regions.top_states_by_orders)
top_cities_by_orders = _job(regions.top_cities_by_orders)
orders_by_hour = _job(timeseries.orders_by_hour)
orders_by_weekday = _job(timeseries.orders_by_weekday)
monthly_sales = _job(timeseries.monthly_sales)
year_month_sales = _job(timeseries.year_month_sales)
quarterly_revenue = _job(timeseries.quarterly_revenue)
month_seasonality = _job(timeseries.month_seasonality)

# Reviews and delivery
category_review_scores = _job(reviews.category_review_scores)
best_reviewed_categories = _job(reviews.best_reviewed_categories)
worst_reviewed_categories = _job(reviews.worst_reviewed_categories)
category_mean_score = _job(reviews.category_mean_score)
review_score_distribution = _job(reviews.review_score_distribution)
delivery_performance = _job(delivery.delivery_performance)
delivery_delay_stats = _job(delivery.delivery_delay_stats)
delivery_days_distribution = _job(delivery.delivery_days_distribution)
delivery_time_by_state = _job(delivery.delivery_time_by_state)
on_time_deliveries = _job(delivery.on_time_deliveries)
delay_histogram = _job(delivery.delay_histogram)
delay_boxplot_stats = _job(delivery.delay_boxplot_stats)

# Business metrics
business_summary = _job(business.business_summary)
top_sellers_by_revenue = _job(business.top_sellers_by_revenue)
top_sellers_by_orders = _job(business.top_sellers_by_orders)
payment_type_distribution = _job(business.payment_type_distribution)
payment_installments = _job(business.payment_installments)
customer_lifetime_value = _job(business.customer_lifetime_value)
order_frequency_distribution = _job(business.order_frequency_distribution)
order_status_distribution = _job(business.order_status_distribution)

# Dashboard measures
sliced_kpis = _job(measures.sliced_kpis)
kpis_by_state_month = _job(measures.kpis_by_state_month)
kpis_by_category = _job(measures.kpis_by_category)
kpi_trend = _job(measures.kpi_trend)
sales_mom = _job(measures.sales_mom)
orders_mom = _job(measures.orders_mom)
customers_mom = _job(measures.customers_mom)
delivery_kpis_by_month = _job(measures.delivery_kpis_by_month)
top_bottom_categories = _job(measures.top_bottom_categories)
top_bottom_cities = _job(measures.top_bottom_cities)
city_sales_growth = _job(measures.city_sales_growth)
payment_mix_trend = _job(measures.payment_mix_trend)
order_status_funnel = _job(measures.order_status_funnel)
undelivered_orders = _job(measures.undelivered_orders)
top_late_cities = _job(measures.top_late_cities)
sales_detail = _job(measures.sales_detail)
service_detail = _job(measures.service_detail)

# Findings
repeat_purchase_rate = _job(insights.repeat_purchase_rate)
cohort_retention = _job(insights.cohort_retention)
completion_by_payment = _job(insights.completion_by_payment)
state_concentration = _job(insights.state_concentration)
repeat_rate_by_review = _job(insights.repeat_rate_by_review)
approx_monthly_buyers = _job(insights.approx_monthly_buyers)

# Further delivery, freight and review reports
seller_delivery_performance = _job(delivery.seller_delivery_performance)
freight_share_by_state = _job(delivery.freight_share_by_state)
state_shipping_flows = _job(delivery.state_shipping_flows)
review_response_time = _job(reviews.review_response_time)
review_score_by_delay = _job(reviews.review_score_by_delay)
delivery_by_distance = _job(delivery.delivery_by_distance)

# Buying patterns and unusual days
categories_bought_together = _job(baskets.categories_bought_together)
price_changes = _job(baskets.price_changes)
order_spike_days = _job(timeseries.order_spike_days)
late_delivery_risk = _job(forecasts.late_delivery_risk)
low_review_risk = _job(forecasts.low_review_risk)
sales_forecast = _job(forecasts.sales_forecast)

# Where orders get stuck, and where money is missing
late_delivery_causes = _job(delivery.late_delivery_causes)
order_backlog_by_day = _job(delivery.order_backlog_by_day)
payment_reconciliation = _job(business.payment_reconciliation)

# Whom to keep, and what they complain about
customer_segments = _job(customers.customer_segments)
review_complaint_words = _job(reviews.review_complaint_words)
