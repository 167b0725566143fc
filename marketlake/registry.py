"""Registry of the inspections, reports, jobs and streams exposed by the CLI, keyed by name."""

from collections.abc import Callable

from marketlake.jobs import build, export, history, monthly, refresh, sample
from marketlake.models import categories, demand, recommendations, review_text, segments
from marketlake.models import delivery as delivery_models
from marketlake.quality import (
    checks,
    keys,
    landed_files,
    orders,
    profiles,
    published,
    readiness,
    sources,
)
from marketlake.reports import (
    baskets,
    customers,
    delivery,
    estimates,
    payouts,
    reputation,
    reviews,
    sales,
    sellers,
)
from marketlake.sources.market import read_market
from marketlake.streaming.orders import (
    ORDER_STATUS,
    PAID_ORDERS,
    start_order_status_stream,
    start_paid_orders_stream,
)
from marketlake.streaming.sellers import (
    DAILY_SALES,
    REVIEW_ALERTS,
    start_daily_sales_stream,
    start_review_alerts_stream,
)


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


# Each inspection takes a landing zone.
INSPECTIONS = {
    "ready": readiness.folder_readiness,
    "routes": landed_files.file_routes,
    "health": landed_files.file_health,
    "types": landed_files.inferred_types,
}

# Each report takes a SparkSession and the location of the tables, and writes nothing.
REPORTS = _index_by_name(
    sales.monthly_sales_summary,
    sales.daily_category_trend,
    sales.sales_cube,
    sales.category_top_products,
    sales.city_sales_folded,
    sales.payment_mix,
    sellers.seller_category_rank,
    sellers.canceled_orders_histogram,
    sellers.seller_revenue_classes,
    sellers.seller_monthly_activity,
    sellers.seller_dispatch_delays,
    reputation.seller_score_at_purchase,
    payouts.payment_allocation,
    customers.top_customers_by_orders,
    customers.customer_cohort_retention,
    customers.customer_rfm_scores,
    customers.repeat_purchase_gaps,
    customers.repeat_purchase_survival,
    customers.linked_customer_groups,
    delivery.order_funnel,
    delivery.delivery_by_state,
    delivery.open_order_backlog,
    delivery.zip_centroids,
    delivery.freight_by_distance,
    reviews.review_score_by_delay,
    reviews.review_terms,
    history.reviews_latest_per_order,
    baskets.product_pairs,
    baskets.product_copurchase_rank,
    baskets.frequent_category_sets,
    baskets.category_association_rules,
    estimates.approx_seller_reach,
    estimates.approx_delivery_quantiles,
    estimates.approx_frequent_keys,
    profiles.lake_column_profile,
    profiles.product_measure_audit,
    sources.source_quality_report,
    sources.daily_order_anomalies,
    keys.orphan_key_report,
    keys.repeated_key_report,
    orders.order_timeline_violations,
    orders.payment_reconciliation,
    orders.price_outliers,
    published.seller_amount_inflation,
    published.customer_experience_changes,
    recommendations.product_recommendations,
    demand.category_demand_forecast,
)

# Each job also takes a third argument: the output location for its tables, files or model.
JOBS = _index_by_name(
    build.build_paid_orders,
    build.build_paid_orders_strict,
    build.build_sellers_performance,
    build.build_sellers_performance_exact,
    build.build_customer_experience,
    build.build_customer_experience_by_person,
    build.build_order_items_detailed,
    checks.validate_sellers_performance,
    monthly.orders_upsert,
    refresh.sellers_performance_refresh,
    refresh.customer_experience_refresh,
    monthly.order_items_month_backfill,
    history.order_status_history,
    sample.order_sample,
    export.reviews_csv_export,
    estimates.approx_buyer_rollups,
    segments.customer_segments,
    delivery_models.late_delivery_model,
    delivery_models.delivery_days_model,
    review_text.low_score_text_model,
    review_text.review_topics,
    categories.missing_category_model,
)

# Keyed by sink table. Each stream takes a directory with an inbox per source table, the lake and trigger settings.
STREAMS = {
    ORDER_STATUS.name: lambda input_dir, lake, trigger: start_order_status_stream(
        f"{input_dir}/order_updates", lake, trigger
    ),
    PAID_ORDERS.name: lambda input_dir, lake, trigger: start_paid_orders_stream(
        f"{input_dir}/order_items", f"{input_dir}/order_payments", lake, trigger
    ),
    DAILY_SALES.name: lambda input_dir, lake, trigger: start_daily_sales_stream(
        f"{input_dir}/order_items", read_market(lake.spark, lake.root), lake, trigger
    ),
    REVIEW_ALERTS.name: lambda input_dir, lake, trigger: start_review_alerts_stream(
        f"{input_dir}/order_reviews", read_market(lake.spark, lake.root), lake, trigger
    ),
}
