"""Estimate a feed's final delay prediction for a stop from its first prediction.

Feeds underestimate delay, and the error grows with both the prediction horizon and the
current delay. A linear model of the residual captures both effects. Route and hour features
are omitted because they increased held-out error.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from railclock.analysis.predictions import (
    earliest_prediction,
    latest_prediction,
    usable_predictions,
)
from railclock.functions.numbers import clamp
from railclock.functions.times import seconds_between
from railclock.learning.training import fit_and_save, score
from railclock.operators.delays import CALL_KEY, DELAY

FEATURES = ("minutes_late", "minutes_ahead")


def correction_examples(fact: DataFrame) -> DataFrame:
    """Build one example per call predicted in multiple captures, with features from the first only."""
    calls = usable_predictions(fact).groupBy(*CALL_KEY)
    horizon_seconds = seconds_between(
        "first.ingested_at_utc", "first.predicted_arrival_time"
    )
    return (
        calls.agg(
            earliest_prediction().alias("first"), latest_prediction().alias("last")
        )
        .filter("first.ingested_at_utc < last.ingested_at_utc")
        .select(
            *CALL_KEY,
            col(f"first.{DELAY}").alias("first_delay_seconds"),
            col(f"last.{DELAY}").alias("final_delay_seconds"),
            clamp(col(f"first.{DELAY}") / 60, -10, 10).alias("minutes_late"),
            clamp(horizon_seconds / 60, 0, 90).alias("minutes_ahead"),
        )
    )


def train_correction_model(examples: DataFrame, folder: str) -> str:
    """Fit the change in delay from first to final prediction and return the saved model's path."""
    labelled = examples.withColumn(
        "label", expr("final_delay_seconds - first_delay_seconds")
    )
    estimator = LinearRegression(regParam=1.0)
    return fit_and_save(
        estimator, labelled, FEATURES, without_examples=0.0, folder=folder
    )


def predict_final_delays(examples: DataFrame, model_path: str) -> DataFrame:
    """Estimate each example's final delay using a saved model."""
    return score(examples, model_path).selectExpr(
        *CALL_KEY,
        "first_delay_seconds",
        "final_delay_seconds",
        "first_delay_seconds + estimate AS estimated_delay_seconds",
    )
