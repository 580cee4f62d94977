"""Tests for the statistical models: optimality, holdout accuracy and data leakage."""

from datetime import date

import numpy as np
import pytest

from railclock.frames import create_local_dataframe
from railclock.learning import effects
from railclock.learning.effects import fit_route_and_stop_effects
from railclock.learning.stop_patterns import cluster_stops
from railclock.operators.delays import CALL_KEY, DELAY, TRIP_KEY
from railclock.queries import learning
from tests.networks import make_small_network, update
from tests.support import to_multiset, run_sql_definition

FIRST_SCORED_DATE = date(2026, 11, 3)


def assert_effects_minimise_the_loss(calls_pdf, effects_pdf) -> None:
    """Assert that the fitted effects match the solution of the ridge normal equations."""
    effect_index = {
        key: i
        for i, key in enumerate(zip(effects_pdf.effect_type, effects_pdf.effect_id))
    }
    feature_indices = [
        [effect_index[kind, effect_id] for effect_id in calls_pdf[f"{kind}_id"]]
        for kind in ("route", "stop")
    ]
    gram = np.zeros((len(effects_pdf), len(effects_pdf)))
    moments = np.zeros(len(effects_pdf))
    for row_indices in feature_indices:
        np.add.at(moments, row_indices, calls_pdf[DELAY] - calls_pdf[DELAY].mean())
        for col_indices in feature_indices:
            np.add.at(gram, (row_indices, col_indices), 1)
    assert list(effects_pdf.observations) == list(gram.diagonal())
    expected = np.linalg.solve(gram + 10 * np.eye(len(effects_pdf)), moments)
    assert np.abs(effects_pdf.effect_seconds - expected).max() < 0.01


def test_effects_match_ridge_solution_on_sample(spark, sample):
    calls_pdf = run_sql_definition("latest_prediction", sample).to_pandas()
    assert_effects_minimise_the_loss(
        calls_pdf, learning.route_stop_delay_effects(spark, sample).toPandas()
    )


def test_effects_are_accurate_with_high_cardinality_and_skew(spark):
    calls_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, '0', string(pmod(hash(id, 1), 3) + id % 4500 div 150)) AS route_id",
        "if(id % 3 = 0, '0', string(id div 3 % 4500)) AS stop_id",
        f"if(id % 3 = 0, 500, pmod(hash(id), 200) + id % 4500 div 50) AS {DELAY}",
    )
    assert_effects_minimise_the_loss(
        calls_df.toPandas(), fit_route_and_stop_effects(calls_df).toPandas()
    )


def test_corrected_arrivals_outperform_first_predictions_on_holdout(spark, sample):
    valid_pdf = run_sql_definition("usable_predictions", sample).to_pandas()
    valid_pdf = valid_pdf[valid_pdf.realtime_trip_start_date >= FIRST_SCORED_DATE]
    sort_cols = [
        "ingested_at_utc",
        "distance",
        "predicted_arrival_time",
        "scheduled_arrival_utc",
    ]
    first_pdf = (
        valid_pdf.assign(distance=valid_pdf[DELAY].abs())
        .sort_values(sort_cols)
        .drop_duplicates(CALL_KEY)
    )
    final_pdf = (
        run_sql_definition("latest_prediction", sample)
        .to_pandas()
        .query("captures > 1")
    )
    expected_pdf = first_pdf.merge(final_pdf, on=CALL_KEY)[
        [*CALL_KEY, f"{DELAY}_x", f"{DELAY}_y"]
    ]

    scored_pdf = learning.arrival_correction_model(spark, sample).toPandas()
    assert to_multiset(scored_pdf.iloc[:, :-1].itertuples(index=False)) == to_multiset(
        expected_pdf.itertuples(index=False)
    )
    corrected_mse = (
        (scored_pdf.estimated_delay_seconds - scored_pdf.final_delay_seconds) ** 2
    ).mean()
    assert (
        corrected_mse
        < (
            (scored_pdf.first_delay_seconds - scored_pdf.final_delay_seconds) ** 2
        ).mean()
    )


def test_late_probabilities_outperform_training_base_rate_on_holdout(spark, sample):
    trips_pdf = run_sql_definition("trip_delay_profile", sample).to_pandas()
    trips_pdf["ended_late"] = trips_pdf.last_delay_seconds > 60
    is_holdout = trips_pdf.realtime_trip_start_date >= FIRST_SCORED_DATE
    expected_pdf = trips_pdf[is_holdout][[*TRIP_KEY, "route_id", "ended_late"]]

    scored_pdf = learning.late_trip_classifier(spark, sample).toPandas()
    assert to_multiset(scored_pdf.iloc[:, :-1].itertuples(index=False)) == to_multiset(
        expected_pdf.itertuples(index=False)
    )
    assert scored_pdf.late_probability.between(0, 1).all()
    baseline_brier = (
        (trips_pdf[~is_holdout].ended_late.mean() - scored_pdf.ended_late) ** 2
    ).mean()
    assert (
        (scored_pdf.late_probability - scored_pdf.ended_late) ** 2
    ).mean() < 0.8 * baseline_brier


@pytest.mark.parametrize(
    "query", [learning.arrival_correction_model, learning.late_trip_classifier]
)
def test_future_captures_do_not_leak_into_estimates(spark, tmp_path, query):
    def estimate(final_delay: int) -> float:
        next_day = {"start_date": "20261103"}
        updates = [
            update(-30, 20),
            update(-5, 90),
            update(1410, 86_400 + 30, **next_day),
        ]
        updates += [
            update(1435, 86_400 + final_delay, stop, **next_day)
            for stop in ("S1", "S3")
        ]
        (row,) = query(
            spark,
            make_small_network(updates=updates).write(tmp_path / str(final_delay)),
        ).collect()
        return row[-1]

    assert estimate(0) == pytest.approx(estimate(900))


@pytest.mark.parametrize(
    "query",
    [
        learning.route_stop_delay_effects,
        learning.arrival_correction_model,
        learning.late_trip_classifier,
        learning.stop_delay_pattern_clusters,
    ],
)
def test_models_handle_missing_training_data(spark, silent, tmp_path, query):
    assert query(spark, silent).collect() == []
    holdout_updates = [
        update(minute, 86_400, start_date="20261103") for minute in (1410, 1420)
    ]
    rows = query(
        spark, make_small_network(updates=holdout_updates).write(tmp_path)
    ).collect()
    assert rows and all(np.isfinite(row[-1]) for row in rows)


def test_stops_are_assigned_to_nearest_centroid(spark, sample):
    stops_pdf = (
        learning.stop_delay_pattern_clusters(spark, sample)
        .toPandas()
        .sort_values("stop_id")
    )
    calls_pdf = run_sql_definition("latest_prediction", sample).to_pandas()
    is_late = calls_pdf[DELAY] > 60
    hour_bucket = (
        calls_pdf.predicted_arrival_time.dt.tz_convert("America/New_York").dt.hour // 4
    )
    overall_share = is_late.groupby(calls_pdf.stop_id).mean()
    shares_pdf = (
        is_late.groupby([calls_pdf.stop_id, hour_bucket])
        .mean()
        .unstack()
        .apply(lambda col: col.fillna(overall_share))
    )
    features = np.stack(stops_pdf.late_shares)
    assert list(stops_pdf.stop_id) == list(shares_pdf.index) and np.allclose(
        features, shares_pdf
    )

    assert list(stops_pdf.cluster_id.drop_duplicates()) == [0, 1, 2, 3]
    centroids = np.stack(
        [features[stops_pdf.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert np.allclose(
        distances[np.arange(len(stops_pdf)), stops_pdf.cluster_id],
        distances.min(axis=1),
    )


@pytest.mark.parametrize("distinct", [2, 4, 5])
def test_clusters_are_non_empty_when_most_stops_have_identical_features(
    spark, distinct
):
    rows = [(f"{n:03d}", [n / 100 if n < distinct else 0.0] * 6) for n in range(200)]
    clustered_df = cluster_stops(
        create_local_dataframe(spark, rows, "stop_id string, late_shares array<double>")
    )
    assert {row.cluster_id for row in clustered_df.collect()} == set(
        range(min(distinct, 4))
    )


def test_effects_fit_raises_when_solver_does_not_converge(spark, monkeypatch):
    rows = [(f"R{n % 3}", f"S{n % 7}", n * n % 100) for n in range(60)]
    latest_df = create_local_dataframe(
        spark, rows, f"route_id string, stop_id string, {DELAY} bigint"
    )
    fits = (
        effects.fit_route_and_stop_effects(latest_df, solver=solver)
        for solver in ("normal", "l-bfgs")
    )
    exact_effects, lbfgs_effects = (
        dict(fit_df.select("effect_id", "effect_seconds").collect()) for fit_df in fits
    )
    assert lbfgs_effects == pytest.approx(exact_effects, abs=1e-4)
    monkeypatch.setattr(effects, "MOST_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        effects.fit_route_and_stop_effects(latest_df, solver="l-bfgs")
