"""Predict customer churn."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.measures import is_sale
from tillflow.functions.times import utc_day
from tillflow.functions.validation import all_not_null
from tillflow.models.classification import (
    area_under_roc,
    train_classifier,
    with_probability,
)
from tillflow.operators.unions import union_by_name
from tillflow.scratch import checkpoint, resolve_output_folder
from tillflow.sinks.versions import VersionedFolder, write_table
from tillflow.sources.tables import TRANSACTIONS, VIEWS

HORIZON_DAYS = 90

# Fixed lookback windows keep the activity features comparable between the training and scoring dates.
_LOOKBACK_DAYS = (30, 90, 180)
_FEATURES = (
    "since_sale",
    "since_visit",
    *(
        f"{activity}_days_{days}"
        for activity in ("sale", "visit")
        for days in _LOOKBACK_DAYS
    ),
)
_REG_PARAM = 0.02


def get_daily_customer_activity(transactions: DataFrame, views: DataFrame) -> DataFrame:
    """Return one row per customer and `day` with a view or a sale. `bought` flags the days with a sale."""
    sales = transactions.filter(is_sale()).select(
        "customer_id", F.col("date_time").alias("event_time"), "status"
    )
    return (
        union_by_name(views, sales)
        .filter(all_not_null("customer_id", "event_time"))
        .groupBy("customer_id", utc_day("event_time").alias("day"))
        .agg((F.count("status") > 0).alias("bought"))
    )


def build_churn_examples(daily_activity: DataFrame, cutoff: date) -> DataFrame:
    """Build pre-cutoff features and a post-cutoff `churned` label for each customer who bought before `cutoff`."""
    age_days = F.datediff(F.lit(cutoff), "day")
    bought = F.col("bought")
    recency = F.min(F.when(bought & (age_days > 0), age_days))
    return (
        daily_activity.groupBy("customer_id")
        .agg(
            recency.alias("recency_days"),
            (F.count_if(bought & age_days.between(1 - HORIZON_DAYS, 0)) == 0).alias(
                "churned"
            ),
            F.log(recency).alias("since_sale"),
            F.log(F.min(F.when(age_days > 0, age_days))).alias("since_visit"),
            *(
                F.log1p(F.count_if(bought & age_days.between(1, days))).alias(
                    f"sale_days_{days}"
                )
                for days in _LOOKBACK_DAYS
            ),
            *(
                F.log1p(F.count_if(age_days.between(1, days))).alias(
                    f"visit_days_{days}"
                )
                for days in _LOOKBACK_DAYS
            ),
        )
        .filter(all_not_null("recency_days"))
    )


def predict_churn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 10, 1),
) -> DataFrame:
    """Estimate each existing buyer's probability of making no purchase in the 90 days from `cutoff`.

    The model is trained on examples built as of 90 days earlier, whose labels are fully observed by the cutoff.
    Publishes `model`, `scores` and `quality`. The baseline ranks customers by days since their last purchase.
    """
    daily_activity = checkpoint(
        get_daily_customer_activity(
            TRANSACTIONS.read(spark, data_dir), VIEWS.read(spark, data_dir)
        )
    )
    train_df = build_churn_examples(
        daily_activity, cutoff - timedelta(days=HORIZON_DAYS)
    )
    model = train_classifier(train_df, _FEATURES, "churned", _REG_PARAM)
    with VersionedFolder(
        spark, resolve_output_folder(spark, output_dir)
    ).new_version() as version_dir:
        model.save(f"{version_dir}/model")
        predictions = with_probability(
            build_churn_examples(daily_activity, cutoff), model, "churn_probability"
        )
        scores = write_table(
            predictions.select(
                "customer_id", "recency_days", "churn_probability", "churned"
            ),
            f"{version_dir}/scores",
        )
        score_cols = {"model": "churn_probability", "recency": "recency_days"}
        write_table(
            area_under_roc(scores, "churned", score_cols), f"{version_dir}/quality"
        )
    return scores
