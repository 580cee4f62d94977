"""Train on earlier service dates and score later dates with the saved model."""

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def split_by_date(
    examples: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split examples into service dates before ``cutoff_date`` and those on or after it."""
    before_cutoff = col("realtime_trip_start_date") < cutoff_date
    return examples.filter(before_cutoff), examples.filter(~before_cutoff)


def fit_and_save(
    estimator: Estimator,
    examples: DataFrame,
    feature_cols: Sequence[str],
    without_examples: float,
    folder: str,
) -> str:
    """Fit ``estimator`` to the ``label`` column, save the model, and return its path.

    If all labels are equal, the model predicts that constant. If there are no labels, it
    predicts ``without_examples``. Each fit is saved to its own subfolder, so a model in use is
    never overwritten.
    """
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        constant = without_examples if min_label is None else min_label
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {constant}D AS prediction FROM __THIS__"
            )
        ]
    else:
        stages = [
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            estimator,
        ]
    path = f"{folder}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%fZ}"
    Pipeline(stages=stages).fit(examples.select("label", *feature_cols)).save(path)
    return path


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add a saved model's ``estimate``: its prediction, or a classifier's class 1 probability."""
    scored = PipelineModel.load(model_path).transform(examples)
    if "probability" in scored.columns:
        return scored.withColumn("estimate", vector_to_array("probability")[1])
    return scored.withColumn("estimate", col("prediction"))
