"""Forecast daily unit sales per category several weeks ahead.

The model is multiplicative: a category's recent level times the shop-wide weekday seasonality. Both are fitted on
the full history with exponentially decaying weights, using statistics that are robust to promotions and outages.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.measures import is_sale, total
from tillflow.functions.times import utc_day
from tillflow.functions.validation import all_not_null
from tillflow.operators.unions import union_by_name
from tillflow.scratch import checkpoint, resolve_output_folder
from tillflow.sinks.versions import VersionedFolder, write_table
from tillflow.sources.tables import TRANSACTIONS

# Half-lives of the decay weights, in days.
SEASONALITY_HALF_LIFE = 364
LEVEL_HALF_LIFE = 28

BASELINE_DAYS = 28
HORIZON_DAYS = 28


def aggregate_daily_units(transactions: DataFrame) -> DataFrame:
    sales = transactions.filter(is_sale() & all_not_null("date_time", "category"))
    return sales.groupBy("category", utc_day("date_time").alias("sale_day")).agg(
        total("quantity").alias("units")
    )


def fit_weekly_model(daily_units: DataFrame, cutoff: date) -> DataFrame:
    """Return the fitted `forecast_units` and `baseline_units` (trailing four-week mean) per category and `weekday`."""
    history = daily_units.filter(F.col("sale_day") < cutoff)
    # Broadcast the seasonality table, which has at most seven rows.
    seasonality = F.broadcast(checkpoint(_fit_weekday_seasonality(history, cutoff)))
    recent_history = _fill_missing_days(
        history, history, cutoff - timedelta(BASELINE_DAYS), BASELINE_DAYS
    )
    forecast_units = F.greatest(F.col("level") * F.col("factor"), F.lit(0.0))
    return (
        recent_history.groupBy("category", "weekday")
        .agg(F.avg("units").alias("baseline_units"))
        .join(seasonality, "weekday", "left")
        .join(_fit_category_levels(history, seasonality, cutoff), "category")
        .select(
            "category",
            "weekday",
            forecast_units.alias("forecast_units"),
            "baseline_units",
        )
    )


def forecast_category_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 12, 1),
) -> DataFrame:
    """Forecast each category's units for the four weeks from `cutoff` and return them with the actuals.

    Publishes `model`, `forecast` and `quality`. The baseline repeats each weekday's mean over the last four weeks.
    """
    daily_units = checkpoint(aggregate_daily_units(TRANSACTIONS.read(spark, data_dir)))
    actuals = _fill_missing_days(
        daily_units.filter(F.col("sale_day") < cutoff),
        daily_units,
        cutoff,
        HORIZON_DAYS,
    )
    with VersionedFolder(
        spark, resolve_output_folder(spark, output_dir)
    ).new_version() as version_dir:
        model = write_table(
            fit_weekly_model(daily_units, cutoff), f"{version_dir}/model"
        )
        predictions = actuals.join(model, ["category", "weekday"]).select(
            "category",
            "sale_day",
            "forecast_units",
            "baseline_units",
            F.col("units").alias("actual_units"),
        )
        forecast = write_table(predictions, f"{version_dir}/forecast")
        errors = (
            forecast.withColumnsRenamed(
                {"forecast_units": "model", "baseline_units": "weekday_mean"}
            )
            .unpivot(["actual_units"], ["model", "weekday_mean"], "method", "units")
            .groupBy("method")
            .agg(
                F.sum(F.abs(F.col("units") - F.col("actual_units"))).alias(
                    "total_absolute_error"
                )
            )
        )
        write_table(errors, f"{version_dir}/quality")
    return forecast


def _decay_weight(day: Column, cutoff: date, half_life: int) -> Column:
    """Return an exponential decay weight, normalized to sum to 1 over all days before the cutoff."""
    decay = 0.5 ** (1 / half_life)
    return (1 - decay) * F.pow(decay, F.date_diff(F.lit(cutoff), day) - 1)


def _fit_weekday_seasonality(daily_units: DataFrame, cutoff: date) -> DataFrame:
    """Fit each weekday's `factor`: the weighted mean of shop-wide daily totals, each capped at the 95th percentile."""
    daily_totals = daily_units.groupBy("sale_day").agg(F.sum("units").alias("units"))
    p95_units = daily_totals.agg(F.percentile("units", 0.95)).scalar()
    weight = _decay_weight(F.col("sale_day"), cutoff, SEASONALITY_HALF_LIFE)
    return (
        daily_totals.withColumn("units", F.least("units", p95_units))
        .groupBy(F.weekday("sale_day").alias("weekday"))
        .agg(
            F.try_divide(F.sum(weight * F.col("units")), F.sum(weight)).alias("factor")
        )
    )


def _fit_category_levels(
    daily_units: DataFrame, seasonality: DataFrame, cutoff: date
) -> DataFrame:
    """Fit each category's `level`: the weighted median of deseasonalized units over all days since its first sale."""
    deseasonalized = (
        daily_units.withColumn("weekday", F.weekday("sale_day"))
        .withColumn("weight", _decay_weight(F.col("sale_day"), cutoff, LEVEL_HALF_LIFE))
        .join(seasonality, "weekday")
        .withColumn("value", F.zeroifnull(F.try_divide("units", "factor")))
    )
    # Days without sales all have value 0, so one row per category with the remaining weight represents them.
    total_weight = 1 - F.pow(
        0.5, F.date_diff(F.lit(cutoff), F.min("sale_day")) / LEVEL_HALF_LIFE
    )
    zero_sales = deseasonalized.groupBy("category").agg(
        F.lit(0.0).alias("value"), (total_weight - F.sum("weight")).alias("weight")
    )
    window = Window.partitionBy("category")
    is_upper_half = 2 * F.sum("weight").over(window.orderBy("value")) >= F.sum(
        "weight"
    ).over(window)
    upper_half = (
        union_by_name(deseasonalized, zero_sales)
        .withColumn("is_upper_half", is_upper_half)
        .filter("is_upper_half")
    )
    return upper_half.groupBy("category").agg(F.min("value").alias("level"))


def _fill_missing_days(
    categories: DataFrame, daily_units: DataFrame, start_date: date, num_days: int
) -> DataFrame:
    """Return daily `units` and `weekday` per category for `num_days` from `start_date`, zero-filling missing days."""
    date_spine = F.explode(
        F.sequence(F.lit(start_date), F.lit(start_date + timedelta(num_days - 1)))
    )
    return (
        categories.select("category")
        .distinct()
        .withColumn("sale_day", date_spine)
        .join(daily_units, ["category", "sale_day"], "left")
        .withColumns({"units": F.zeroifnull("units"), "weekday": F.weekday("sale_day")})
    )
