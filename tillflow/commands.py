"""Registry of commands by name. Each command takes a SparkSession and an input location."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillflow import reports
from tillflow.jobs import (
    archives,
    catch_up,
    daily_sales,
    exports,
    imports,
    master_data,
    publishing,
    registration,
    repairs,
)
from tillflow.models import cancellation, churn, forecast, recommendations, segments
from tillflow.streaming import (
    dashboards,
    dedup,
    enrich,
    ingest,
    kpis,
    lateness,
    monitoring,
    records,
    relay,
    reminders,
    signups,
    tail,
    windows,
)

Command = Callable[..., DataFrame]

REPORTS = tuple(
    report
    for name, report in inspect.getmembers(reports, inspect.isfunction)
    if report.__module__ == reports.__name__ and not name.startswith("_")
)

JOBS = (
    imports.import_collections,
    publishing.publish_transactions,
    publishing.publish_product_views,
    publishing.replay_transactions_to_topic,
    publishing.replay_views_to_topic,
    registration.register_customers,
    registration.register_products,
    master_data.merge_product_changes,
    catch_up.rejected_messages,
    catch_up.merge_new_transactions,
    repairs.dedup_transactions,
    repairs.reissue_reused_view_ids,
    repairs.backfill_transaction_prices,
    daily_sales.upsert_daily_sales,
    exports.publish_kpi_tables,
    exports.export_sales_extract,
    exports.approx_reach_rollup,
    archives.archive_views_by_month,
    archives.archive_transactions_by_month,
)

STREAMS = (
    ingest.ingest_transactions,
    ingest.ingest_product_views,
    records.ingest_interactions,
    records.ingest_system_logs,
    tail.tail_topic,
    relay.requests_to_stores,
    records.relay_interactions_and_logs,
    signups.signups_to_published_views,
    monitoring.stream_progress_report,
    kpis.topics_to_live_kpis,
    kpis.topics_to_kpi_collections,
    dashboards.stream_top_products,
    dashboards.stream_customer_totals,
    dashboards.stream_error_alerts,
    windows.stream_views_tumbling,
    windows.stream_sales_sliding,
    windows.stream_sessions,
    windows.stream_conversions,
    lateness.stream_late_views,
    dedup.stream_dedup_views,
    enrich.stream_enrich_with_refresh,
    reminders.stream_abandoned_wishlists,
)

MODELS = (
    recommendations.recommend_products,
    segments.customer_clusters,
    cancellation.predict_cancellation,
    churn.predict_churn,
    forecast.forecast_category_sales,
)

COMMANDS: dict[str, Command] = {
    command.__name__: command for command in (*STREAMS, *JOBS, *REPORTS, *MODELS)
}
