"""Entry points for running each report on a folder of the shop's tables.

These functions only bind tables to the plans in `tillflow.plans`. Call a plan directly to run it on other
DataFrames or with other parameters. Pass a `Period` as `data_dir` to restrict a report to a date range.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.validation import is_accepted
from tillflow.operators.unions import union_tables
from tillflow.plans.baskets import bundles, pairs
from tillflow.plans.customers import profiles, retention
from tillflow.plans.estimates import sketches
from tillflow.plans.graphs import accounts, paths
from tillflow.plans.journeys import browsing, wishes
from tillflow.plans.operations import logs, topics
from tillflow.plans.products import catalog, feedback, popularity, prices
from tillflow.plans.quality import audits, reconciliation
from tillflow.plans.sales import breakdowns, trends
from tillflow.sources.feeds import FEEDS, EventFeed
from tillflow.sources.tables import (
    CUSTOMERS,
    INTERACTIONS,
    LOGS,
    PRODUCTS,
    TRANSACTION_MESSAGES,
    TRANSACTIONS,
    VIEW_MESSAGES,
    VIEWS,
    DataFolder,
    Table,
)


def revenue_by_period(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return sales, buyers, units and revenue per day and per month."""
    return trends.revenue_by_period(TRANSACTIONS.read(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return daily revenue with day-over-day change, running total and 7-day moving average."""
    return trends.revenue_trend(TRANSACTIONS.read(spark, data_dir))


def category_monthly_growth(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each category's month-over-month growth and share of regional revenue."""
    return trends.category_monthly_growth(TRANSACTIONS.read(spark, data_dir))


def revenue_anomalies(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Flag anomalies in each country's daily revenue against a trailing 28-day baseline."""
    return trends.revenue_anomalies(TRANSACTIONS.read(spark, data_dir))


def revenue_by_region_rollup(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return revenue by country, with region subtotals and a grand total."""
    return breakdowns.revenue_by_region_rollup(TRANSACTIONS.read(spark, data_dir))


def status_payment_cube(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Aggregate transactions by status and payment method, with all subtotals."""
    return breakdowns.status_payment_cube(TRANSACTIONS.read(spark, data_dir))


def category_completion_rates(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return completion and cancellation rates per category."""
    return breakdowns.category_completion_rates(TRANSACTIONS.read(spark, data_dir))


def supplier_revenue(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Rank suppliers by revenue."""
    return breakdowns.supplier_revenue(TRANSACTIONS.read(spark, data_dir))


def discount_response(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return views, sales and revenue by category and discount band."""
    return breakdowns.discount_response(
        *_read(spark, data_dir, TRANSACTIONS, VIEWS, PRODUCTS)
    )


def first_match_products(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Deduplicate products, keeping the document that lookups use for each product ID."""
    return catalog.first_match_products(PRODUCTS.read(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the top 10 products per category, by units and by revenue."""
    return popularity.top_products_per_category(TRANSACTIONS.read(spark, data_dir))


def most_viewed_products(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the 100 most viewed products."""
    return popularity.most_viewed_products(*_read(spark, data_dir, VIEWS, PRODUCTS))


def view_to_purchase_ratio(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compare views with sales for each product."""
    return popularity.view_to_purchase_ratio(
        *_read(spark, data_dir, VIEWS, TRANSACTIONS)
    )


def rating_vs_sales(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Measure the relationship between product ratings and sales."""
    return popularity.rating_vs_sales(*_read(spark, data_dir, PRODUCTS, TRANSACTIONS))


def product_abc_classes(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue share: the first 80%, the next 15% and the rest."""
    return popularity.product_abc_classes(TRANSACTIONS.read(spark, data_dir))


def trending_products(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the top 20 products per week by audience growth."""
    return popularity.trending_products(VIEWS.read(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each product's price history as validity intervals."""
    return prices.product_price_history(VIEWS.read(spark, data_dir))


def interaction_counts(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count wishlist additions, reviews and ratings per product."""
    return feedback.interaction_counts(INTERACTIONS.read(spark, data_dir))


def review_terms(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the most distinctive review terms per category."""
    return feedback.review_terms(*_read(spark, data_dir, INTERACTIONS, PRODUCTS))


def customer_rfm(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each buyer."""
    return profiles.customer_rfm(TRANSACTIONS.read(spark, data_dir))


def browsing_profile(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return a summary of each customer's browsing activity."""
    return profiles.browsing_profile(VIEWS.read(spark, data_dir))


def customer_segment_sales(
    spark: SparkSession, data_dir: DataFolder, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Return revenue by age band, gender and account tenure."""
    return profiles.customer_segment_sales(
        *_read(spark, data_dir, CUSTOMERS, TRANSACTIONS), as_of
    )


def customer_overview(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Combine master data, purchases, views and interactions into one row per customer."""
    return profiles.customer_overview(
        *_read(spark, data_dir, CUSTOMERS, TRANSACTIONS, VIEWS, INTERACTIONS)
    )


def cohort_retention(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return retention for each monthly cohort of first-time buyers."""
    return retention.cohort_retention(TRANSACTIONS.read(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count daily, weekly and monthly active customers for each day."""
    return retention.rolling_active_customers(
        *_read(spark, data_dir, VIEWS, TRANSACTIONS, INTERACTIONS)
    )


def repurchase_intervals(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Measure the time between repeat purchases in each category."""
    return retention.repurchase_intervals(TRANSACTIONS.read(spark, data_dir))


def view_attribution(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Attribute each sale to the view that led to it."""
    return browsing.view_attribution(*_read(spark, data_dir, TRANSACTIONS, VIEWS))


def browsing_sessions(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return browsing sessions with their associated sales."""
    return browsing.browsing_sessions(*_read(spark, data_dir, VIEWS, TRANSACTIONS))


def viewed_never_bought(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find products that each customer viewed but never bought."""
    return browsing.viewed_never_bought(*_read(spark, data_dir, VIEWS, TRANSACTIONS))


def wishlist_conversion(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return wishlist-to-sale conversion rates and time to conversion."""
    return wishes.wishlist_conversion(
        *_read(spark, data_dir, INTERACTIONS, TRANSACTIONS, PRODUCTS)
    )


def purchase_funnel(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count customers per product at each funnel stage: view, wishlist, purchase and review."""
    return wishes.purchase_funnel(
        *_read(spark, data_dir, VIEWS, INTERACTIONS, TRANSACTIONS)
    )


def bought_together(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find product pairs bought by the same customer on the same day."""
    return pairs.bought_together(TRANSACTIONS.read(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the five most similar products for each product, based on shared buyers."""
    return pairs.similar_products(TRANSACTIONS.read(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find frequent itemsets of any size in customer purchases."""
    return bundles.frequent_product_sets(TRANSACTIONS.read(spark, data_dir))


def product_browse_rank(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Rank products by their centrality in the browsing graph."""
    return paths.product_browse_rank(VIEWS.read(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Detect communities of products that the same customers browse and buy."""
    return paths.product_communities(*_read(spark, data_dir, VIEWS, TRANSACTIONS))


def linked_customer_accounts(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Link customer accounts that belong to the same person."""
    return accounts.linked_customer_accounts(CUSTOMERS.read(spark, data_dir))


def approx_product_viewers(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Estimate the number of distinct viewers per product."""
    return sketches.approx_product_viewers(VIEWS.read(spark, data_dir))


def approx_sale_value_quantiles(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Estimate quantiles of sale value per region and category."""
    return sketches.approx_sale_value_quantiles(TRANSACTIONS.read(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Estimate which products and customers account for the most views."""
    return sketches.approx_heavy_hitters(VIEWS.read(spark, data_dir))


def audit_transactions(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count null and invalid values in stored transactions per month."""
    return audits.audit_transactions(TRANSACTIONS.read(spark, data_dir))


def audit_product_views(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count null and invalid values in stored views per month."""
    return audits.audit_product_views(VIEWS.read(spark, data_dir))


def last_stored_ids(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the maximum ID and the row, null and distinct counts for each of the four ID sequences."""
    id_cols = {
        CUSTOMERS: "customer_id",
        PRODUCTS: "product_id",
        TRANSACTIONS: "transaction_id",
        VIEWS: "view_id",
    }
    return audits.last_stored_ids(
        {
            table.name: table.read(spark, data_dir).select(id_col)
            for table, id_col in id_cols.items()
        }
    )


def orphan_references(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find IDs that are referenced by events but missing from the master data."""
    events = _read_events(spark, data_dir, TRANSACTIONS, VIEWS, INTERACTIONS)
    return audits.orphan_references(
        events, *_read(spark, data_dir, CUSTOMERS, PRODUCTS)
    )


def arrival_delay_by_day(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return daily statistics on the delay between event time and processing time."""
    return audits.arrival_delay_by_day(
        _read_events(spark, data_dir, TRANSACTIONS, VIEWS)
    )


def message_field_profile(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Profile the field names and value types observed in each topic."""
    return topics.message_field_profile(_read_topics(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find missing offset ranges in each topic."""
    return topics.topic_offset_gaps(_read_topics(spark, data_dir))


def reconcile_topics_with_stores(
    spark: SparkSession, data_dir: DataFolder
) -> DataFrame:
    """Reconcile each topic with its store to identify missing, altered and duplicated events."""

    def reconcile_feed(feed: EventFeed) -> DataFrame:
        messages, documents = _read(spark, data_dir, feed.messages, feed.documents)
        accepted = feed.message_format.decode(messages).filter(is_accepted())
        return reconciliation.reconcile(
            accepted,
            documents,
            feed.counter,
            feed.documents.time,
            feed.message_format.columns,
        )

    return union_tables({feed.messages.name: reconcile_feed(feed) for feed in FEEDS})


def log_levels_hourly(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count log records per level and hour."""
    return logs.log_levels_hourly(LOGS.read(spark, data_dir))


def error_incident_impact(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find error incidents in the logs and the purchases canceled during each."""
    return logs.error_incident_impact(*_read(spark, data_dir, LOGS, TRANSACTIONS))


def _read(spark: SparkSession, data_dir: DataFolder, *tables: Table) -> list[DataFrame]:
    return [table.read(spark, data_dir) for table in tables]


def _read_events(
    spark: SparkSession, data_dir: DataFolder, *tables: Table
) -> dict[str, DataFrame]:
    return {
        table.name: table.read(spark, data_dir).withColumnRenamed(
            "date_time", "event_time"
        )
        for table in tables
    }


def _read_topics(spark: SparkSession, data_dir: DataFolder) -> dict[str, DataFrame]:
    return {
        table.name: table.read(spark, data_dir)
        for table in (TRANSACTION_MESSAGES, VIEW_MESSAGES)
    }
