"""Predict the probability that a trip ends late, as of its first appearance in a feed."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from railclock.analysis.predictions import (
    earliest_prediction,
    latest_prediction,
    usable_predictions,
)
from railclock.functions.numbers import clamp
from railclock.functions.times import seconds_between
from railclock.learning.training import fit_and_save, score
from railclock.operators.delays import CALL_KEY, DELAY, TRIP_KEY
from railclock.settings import TOLERANCE_SECONDS

FEATURES = ("minutes_late_at_next_stop", "minutes_late_at_end", "minutes_to_end")


def trip_examples(fact: DataFrame, tolerance: int = TOLERANCE_SECONDS) -> DataFrame:
    """Build one example per trip: the ``ended_late`` label and features from its first capture."""
    calls = usable_predictions(fact).groupBy(*CALL_KEY)
    first_seen = F.min("first.ingested_at_utc").over(Window.partitionBy(*TRIP_KEY))
    outcome = struct(
        "last.scheduled_arrival_utc", "stop_id", "last.route_id", f"last.{DELAY}"
    )
    initial_prediction = when(
        col("first.ingested_at_utc") == col("first_seen"),
        struct("first.scheduled_arrival_utc", "stop_id", f"first.{DELAY}"),
    )
    next_stop = F.min(initial_prediction)
    last_stop = F.max(initial_prediction)
    remaining_seconds = seconds_between(
        F.min("first_seen"), last_stop["scheduled_arrival_utc"]
    )
    return (
        calls.agg(
            earliest_prediction().alias("first"), latest_prediction().alias("last")
        )
        .withColumn("first_seen", first_seen)
        .groupBy(*TRIP_KEY)
        .agg(
            F.min(outcome)["route_id"].alias("route_id"),
            (F.max(outcome)[DELAY] > tolerance).alias("ended_late"),
            clamp(next_stop[DELAY] / 60, -5, 5).alias("minutes_late_at_next_stop"),
            clamp(last_stop[DELAY] / 60, -5, 5).alias("minutes_late_at_end"),
            clamp(remaining_seconds / 60, 0, 90).alias("minutes_to_end"),
        )
    )


def train_classifier(examples: DataFrame, folder: str) -> str:
    """Fit a logistic regression for ``ended_late`` and return the saved model's path."""
    labelled = examples.withColumn("label", col("ended_late").cast("double"))
    estimator = LogisticRegression(regParam=0.001, tol=1e-4)
    return fit_and_save(
        estimator, labelled, FEATURES, without_examples=0.5, folder=folder
    )


def predict_late_probabilities(examples: DataFrame, model_path: str) -> DataFrame:
    """Predict each trip's probability of ending late using a saved model."""
    probability = col("estimate").alias("late_probability")
    return score(examples, model_path).select(
        *TRIP_KEY, "route_id", "ended_late", probability
    )
