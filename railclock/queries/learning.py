"""Entry points for statistical models of delay."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from railclock.learning import arrival_correction, effects, late_trips, stop_patterns
from railclock.learning.training import split_by_date
from railclock.queries.defaults import FIRST_SCORED_DATE
from railclock.queries.opening import (
    Source,
    get_latest_predictions,
    open_models,
    open_warehouse,
)
from railclock.storage.scratch import materialize


def route_stop_delay_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the delay attributable to each route and each stop."""
    return effects.fit_route_and_stop_effects(
        get_latest_predictions(open_models(spark, source))
    )


def stop_delay_pattern_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster stops into four groups by their time-of-day delay pattern."""
    profiles_df = stop_patterns.late_shares(
        get_latest_predictions(open_models(spark, source))
    )
    return stop_patterns.cluster_stops(profiles_df)


def arrival_correction_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_scored: date = FIRST_SCORED_DATE,
) -> DataFrame:
    """Train a correction model for initial predictions on earlier dates and score later dates."""
    warehouse = open_warehouse(spark, source, target)
    models = open_models(spark, source)
    examples_df = materialize(models.per_trip(arrival_correction.correction_examples))
    training_df, scoring_df = split_by_date(examples_df, first_scored)
    model = arrival_correction.train_correction_model(
        training_df, warehouse.fitted("arrival_correction")
    )
    return arrival_correction.predict_final_delays(scoring_df, model)


def late_trip_classifier(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_scored: date = FIRST_SCORED_DATE,
) -> DataFrame:
    """Train a classifier on earlier dates and predict the probability that later trips end late."""
    warehouse = open_warehouse(spark, source, target)
    examples_df = materialize(
        open_models(spark, source).per_trip(late_trips.trip_examples)
    )
    training_df, scoring_df = split_by_date(examples_df, first_scored)
    model = late_trips.train_classifier(training_df, warehouse.fitted("late_trips"))
    return late_trips.predict_late_probabilities(scoring_df, model)
