"""Predict which purchases will be canceled."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.measures import is_canceled, is_sale
from tillflow.functions.times import utc_midnight
from tillflow.functions.validation import all_not_null
from tillflow.models.classification import (
    area_under_roc,
    train_classifier,
    with_probability,
)
from tillflow.operators.joins import lookup_join
from tillflow.scratch import resolve_output_folder
from tillflow.sinks.versions import VersionedFolder, write_table
from tillflow.sources.tables import TRANSACTIONS

_FEATURES = (
    "payment_method",
    "category",
    "country",
    "quantity_label",
    "log_price",
    "price_unknown",
)
_REG_PARAM = 0.002


def train_cancellation_model(transactions: DataFrame) -> PipelineModel:
    """Train a classifier on the purchases that have been either completed or canceled."""
    return train_classifier(
        _with_features(_get_labeled_purchases(transactions)),
        _FEATURES,
        "canceled",
        _REG_PARAM,
    )


def score_purchases(transactions: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the model's `cancel_probability`. The purchase status is not used as a feature."""
    predictions = with_probability(
        _with_features(transactions), model, "cancel_probability"
    )
    return predictions.select(*transactions.columns, "cancel_probability")


def predict_cancellation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 10, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Train on purchases before `cutoff` and score those on or after it. `canceled` holds the actual outcome.

    Publishes `model`, `scores` and `quality`. The baseline is the payment method's historical cancellation rate.
    If `model_dir` points to a model published by an earlier run, that model is used and training is skipped.
    """
    transactions = TRANSACTIONS.read(spark, data_dir)
    train_df = transactions.filter(F.col("date_time") < utc_midnight(cutoff))
    test_df = transactions.filter(F.col("date_time") >= utc_midnight(cutoff))
    model = (
        PipelineModel.load(model_dir)
        if model_dir
        else train_cancellation_model(train_df)
    )
    with VersionedFolder(
        spark, resolve_output_folder(spark, output_dir)
    ).new_version() as version_dir:
        model.save(f"{version_dir}/model")
        predictions = score_purchases(test_df, model)
        scores = write_table(
            predictions.select(
                "doc_id", "cancel_probability", _canceled_label(), "payment_method"
            ),
            f"{version_dir}/scores",
        )
        score_cols = {"model": "cancel_probability", "payment_method_rate": "past_rate"}
        quality = area_under_roc(
            _with_historical_rate(scores, _get_labeled_purchases(train_df)),
            "canceled",
            score_cols,
        )
        write_table(quality, f"{version_dir}/quality")
    return scores.drop("payment_method")


def _canceled_label() -> Column:
    return F.when(is_canceled(), True).when(is_sale(), False).alias("canceled")


def _get_labeled_purchases(transactions: DataFrame) -> DataFrame:
    return transactions.select("*", _canceled_label()).filter(all_not_null("canceled"))


def _with_features(transactions: DataFrame) -> DataFrame:
    log_price = F.when(F.col("price") > 0, F.log("price"))
    return transactions.withColumns(
        {
            "quantity_label": F.col("quantity").cast("string"),
            "log_price": log_price,
            "price_unknown": log_price.isNull().cast("double"),
        }
    )


def _with_historical_rate(scores: DataFrame, labeled_purchases: DataFrame) -> DataFrame:
    cancel_rate = F.avg(F.col("canceled").cast("double")).alias("past_rate")
    joined_df = lookup_join(
        scores,
        labeled_purchases.groupBy("payment_method").agg(cancel_rate),
        ["payment_method"],
    )
    return joined_df.withColumn(
        "past_rate",
        F.coalesce("past_rate", labeled_purchases.agg(cancel_rate).scalar()),
    )
