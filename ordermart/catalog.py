"""Registry of all queries and jobs that run on a directory of source tables, keyed by name."""

from ordermart.jobs import (
    activity,
    audit,
    clean_layer,
    customer_feed,
    database,
    extract,
    order_feed,
    refresh,
    staging,
    successive_exports,
    warehouse,
    wide_export,
)
from ordermart.models import delivery as delivery_models
from ordermart.models import forecast, freight, recommendations, segments
from ordermart.plans import (
    cleaning,
    corrections,
    customers,
    delivery,
    dimensions,
    estimates,
    facts,
    products,
    quality,
    reconciliation,
    reports,
    revenue,
    summaries,
)
from ordermart.streaming import items as item_streams
from ordermart.streaming import orders as order_streams
from ordermart.streaming import landing

_QUERY_FUNCTIONS = (
    activity.approx_active_customers,
    audit.quality_audit,
    audit.quality_violations,
    clean_layer.clean_layer_load,
    customer_feed.dim_customer_merge,
    customer_feed.customer_address_history,
    database.database_roundtrip,
    database.database_warehouse_load,
    extract.extract_profile,
    extract.extract_preview,
    extract.csv_schema_inference,
    order_feed.orders_upsert,
    order_feed.fact_incremental_refresh,
    order_feed.monthly_revenue_restatement,
    refresh.full_refresh,
    staging.staging_load,
    staging.csv_rejects,
    staging.csv_file_ingest,
    successive_exports.export_changes,
    successive_exports.stored_star_reports,
    warehouse.warehouse_reload,
    warehouse.warehouse_reset,
    warehouse.star_integrity_check,
    wide_export.sales_wide_export,
    delivery_models.delivery_days_model,
    delivery_models.late_delivery_risk,
    forecast.category_demand_forecast,
    freight.freight_cost_model,
    recommendations.product_recommendations,
    segments.customer_segments,
    cleaning.clean_customers,
    cleaning.clean_products,
    cleaning.clean_orders,
    cleaning.clean_order_items,
    corrections.city_spelling_variants,
    corrections.price_outliers,
    corrections.category_fill_from_baskets,
    customers.customer_rfm,
    customers.cohort_retention,
    customers.customer_identity_clusters,
    delivery.freight_by_weight_band,
    delivery.on_time_delivery,
    delivery.fulfilment_stage_times,
    delivery.open_order_backlog,
    dimensions.dim_customer,
    dimensions.dim_product,
    dimensions.dim_date,
    dimensions.dim_location,
    estimates.approx_region_reach,
    estimates.approx_price_quantiles,
    estimates.approx_best_sellers,
    facts.fact_sales,
    products.top_products_per_category,
    products.product_abc_classes,
    products.price_band_mix,
    products.products_bought_together,
    products.product_copurchase_rank,
    quality.bad_statuses,
    quality.constraint_check,
    quality.duplicate_key_conflicts,
    quality.orphan_references,
    quality.order_timeline_check,
    quality.column_profile,
    reconciliation.unmatched_fact_keys,
    reconciliation.revenue_reconciliation,
    reports.monthly_revenue,
    reports.top_products,
    reports.revenue_by_region,
    reports.revenue_by_category,
    reports.delivery_performance,
    revenue.revenue_cube,
    revenue.monthly_revenue_growth,
    revenue.daily_revenue_trend,
    revenue.order_totals,
    revenue.purchase_hour_pattern,
    revenue.revenue_by_state_at_purchase,
    summaries.repair_summary,
    summaries.delivery_summary,
    summaries.revenue_summary,
    summaries.dedup_summary,
    summaries.date_coverage,
    summaries.location_coverage,
    item_streams.stream_item_dedup,
    item_streams.stream_fact_append,
    item_streams.stream_monthly_revenue,
    item_streams.stream_order_item_match,
    landing.stream_csv_landing,
    order_streams.stream_order_quality,
    order_streams.stream_hourly_orders,
    order_streams.stream_order_status,
)

# Each function takes a SparkSession and the data directory, and returns a DataFrame.
QUERIES = {function.__name__: function for function in _QUERY_FUNCTIONS}
