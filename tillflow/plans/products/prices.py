"""Product price history, reconstructed from the prices recorded on view events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.validation import all_not_null
from tillflow.operators.ordered import with_running_aggregates, last_before, sum_before


def product_price_history(views: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history for each product. The current period has a null `valid_to`.

    When several views of a product share a timestamp, the last one stored (highest `doc_id`) is used.
    """
    observations = (
        views.filter(all_not_null("product_id", "price", "event_time"))
        .groupBy("product_id", "event_time")
        .agg(F.max_by("price", "doc_id").alias("price"))
    )
    ordered_prices = with_running_aggregates(
        observations,
        ["product_id"],
        ["event_time"],
        previous_price=last_before("price"),
        position=sum_before(F.lit(1)),
    )
    # Each period starts at a price change and ends at the next change or at the product's end marker.
    price_changes = ordered_prices.filter(
        ~F.col("price").eqNullSafe(F.col("previous_price"))
    ).drop("previous_price")
    end_markers = ordered_prices.groupBy("product_id").agg(
        F.count("*").alias("position")
    )
    boundaries = with_running_aggregates(
        price_changes.unionByName(end_markers, allowMissingColumns=True),
        ["product_id"],
        ["position"],
        opening=last_before(F.struct("event_time", "price", "position")),
    )
    return boundaries.filter(all_not_null("opening")).select(
        "product_id",
        F.col("opening.event_time").alias("valid_from"),
        F.col("event_time").alias("valid_to"),
        "opening.price",
        (F.col("position") - F.col("opening.position")).alias("observation_count"),
    )
