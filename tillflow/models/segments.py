"""Behavioural customer segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.measures import purchase_amount, is_sale, sum_money
from tillflow.functions.validation import all_not_null
from tillflow.operators.unions import union_by_name
from tillflow.scratch import checkpoint, resolve_output_folder
from tillflow.sinks.versions import VersionedFolder, write_table
from tillflow.sources.tables import TRANSACTIONS, VIEWS

MEASURES = ("view_count", "sale_count", "spend")


def aggregate_customer_activity(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate view count, sale count and spend for every customer with a view or a sale."""
    return (
        union_by_name(views.select("customer_id"), transactions.filter(is_sale()))
        .filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count_if(F.isnull("status")).alias("view_count"),
            F.count("status").alias("sale_count"),
            sum_money(purchase_amount()).alias("spend"),
        )
    )


def assign_segments(activity: DataFrame, count: int, seed: int = 1) -> DataFrame:
    """Add the log-transformed, standardised measures as `position` and the k-means cluster as `segment`."""
    activity = checkpoint(activity)
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in MEASURES
    ]
    row_count, *moments = activity.agg(
        F.count("*"),
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features),
    ).first()
    scaled = activity.withColumn(
        "position",
        F.array(
            *(_standardise(feature, *m) for feature, m in zip(log_features, moments))
        ),
    )
    if row_count == 0:
        return scaled.withColumn("segment", F.lit(0))
    features = scaled.withColumn("features", array_to_vector("position"))
    model = KMeans(
        k=count, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    ).fit(features)
    return model.transform(features).drop("features")


def customer_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Cluster customers into segments by views, purchases and spend.

    Publishes `customers`, and `segments` with each segment's size, centroid and mean measures.
    """
    activity = aggregate_customer_activity(
        VIEWS.read(spark, data_dir), TRANSACTIONS.read(spark, data_dir)
    )
    with VersionedFolder(
        spark, resolve_output_folder(spark, output_dir)
    ).new_version() as version:
        customers = write_table(
            assign_segments(activity, count), f"{version}/customers"
        )
        segments = customers.groupBy("segment").agg(
            F.count("*").alias("customer_count"),
            F.array(
                *(F.avg(F.col("position")[axis]) for axis in range(len(MEASURES)))
            ).alias("centre"),
            *(
                F.avg(F.col(name).cast("double")).alias(f"mean_{name}")
                for name in MEASURES
            ),
        )
        write_table(segments, f"{version}/segments")
    return customers.drop("position")


def _standardise(value: Column, mean: float | None, stddev: float | None) -> Column:
    return (value - mean) / stddev if stddev else F.lit(0.0)
