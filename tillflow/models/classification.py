"""Logistic regression helpers shared by the binary classification models."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import safe_divide
from tillflow.functions.validation import all_not_null
from tillflow.operators.ordered import with_running_aggregates, sum_before
from tillflow.operators.unions import union_by_name

# String values are hashed into this many features, so the model's size does not depend on the data.
NUM_HASHED_FEATURES = 1 << 13


def train_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, reg_param: float
) -> PipelineModel:
    """Train a logistic regression to predict the boolean `label_col` from numeric and string `feature_cols`.

    Null and unseen values have no effect on a prediction.
    """
    # Add one featureless example per class as a uniform prior, so the fit is well defined for any input.
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    labeled_df = train_df.select(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    classifier = LogisticRegression(regParam=reg_param, tol=1e-4, maxIter=50)
    return Pipeline(stages=[hasher, classifier]).fit(
        union_by_name(labeled_df, prior_df)
    )


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as `output_col`."""
    predictions = model.transform(df)
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def area_under_roc(
    predictions: DataFrame, label_col: str, score_cols: Mapping[str, str]
) -> DataFrame:
    """Compute the exact ROC AUC for each `method` in `score_cols`, which maps method names to score columns."""
    score_counts = (
        predictions.filter(all_not_null(label_col))
        .select(
            label_col,
            *(
                F.col(column).cast("double").alias(method)
                for method, column in score_cols.items()
            )
        )
        .unpivot([label_col], list(score_cols), "method", "score")
        .groupBy("method", "score")
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
    )
    ranked_df = with_running_aggregates(
        score_counts, ["method"], ["score"], negatives_below=sum_before("negatives")
    )
    u_statistic = F.sum(
        F.col("positives") * (F.col("negatives_below") + F.col("negatives") / 2)
    )
    return ranked_df.groupBy("method").agg(
        (F.sum("positives") + F.sum("negatives")).alias("row_count"),
        safe_divide(
            safe_divide(u_statistic, F.sum("positives")), F.sum("negatives")
        ).alias("area_under_roc"),
    )
