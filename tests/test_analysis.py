"""Tests comparing connected components, prediction revisions and sketches to exact results."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from railclock.analysis import sketches
from railclock.analysis.revisions import prediction_revisions
from railclock.frames import create_local_dataframe
from railclock.operators.components import with_components
from railclock.operators.delays import DELAY
from railclock.queries import analysis, staging
from tests.networks import make_small_network, update
from tests.support import to_multiset, run_sql_definition, records


@pytest.mark.parametrize("edges_per_contraction", [3, 10_000])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, edges_per_contraction
):
    rng = random.Random(5)
    nodes = [f"{rng.choice('aZé𝄞～')}{i}" for i in range(300)]
    chain_nodes = nodes[:80]
    star_nodes = nodes[80:140]
    other_nodes = nodes[140:]
    pairs = [*pairwise(chain_nodes), *((max(star_nodes), node) for node in star_nodes)]
    pairs += [(rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(90)]
    rng.shuffle(pairs)
    components = {node: {node} for node in nodes}
    for left, right in pairs:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))

    edges = [(*pair, rng.randrange(4)) for pair in pairs]
    actual_df = with_components(
        create_local_dataframe(spark, [(node,) for node in nodes], "node string"),
        create_local_dataframe(spark, edges, "left string, right string, locality int"),
        edges_per_contraction,
    )
    assert to_multiset(
        actual_df.select("node", "component", "component_size")
    ) == to_multiset(
        (node, min(members), len(members)) for node, members in components.items()
    )


@pytest.fixture(scope="module")
def long_series(tmp_path_factory) -> str:
    """Write a source with repeated predictions for each stop arrival over ten hours."""
    rng = random.Random(11)
    updates = []
    for day in range(1, 26):
        delay = 0
        repeat_probability = rng.choice([0.3, 0.7, 0.97])
        for minute in sorted(rng.sample(range(-600, 0), rng.choice([5, 20, 80]))):
            delay = (
                delay
                if rng.random() < repeat_probability
                else rng.choice([0, 0, 61, 62])
            )
            updates.append(
                update(
                    minute, delay + (day - 2) * 86_400, start_date=f"202611{day:02d}"
                )
            )
    updates += [update(minute, minute // 2, trip_id="rare") for minute in range(5)]
    return make_small_network(updates=updates).write(
        tmp_path_factory.mktemp("long_series")
    )


@pytest.mark.parametrize("data", ["long_series", "awkward"])
def test_revisions_with_hot_keys_match_sql_definition(spark, request, data):
    source = request.getfixturevalue(data)
    revisions_df = prediction_revisions(
        staging.stage_stop_updates(spark, source), hot_above=30
    )
    assert to_multiset(revisions_df) == to_multiset(
        run_sql_definition("prediction_revisions", source)
    )


def group_sorted_delays(rows: list[dict], *keys: str) -> dict[tuple, list[int]]:
    groups = defaultdict(list)
    for row in rows:
        if row[DELAY] is not None:
            groups[tuple(row[key] for key in keys)].append(row[DELAY])
    return {key: sorted(delays) for key, delays in groups.items()}


def assert_near_rank(
    estimate: float, delays: list[int], quantile: float, tolerance: float
) -> None:
    min_rank = max(math.floor((quantile - tolerance) * len(delays)), 1)
    max_rank = min(math.ceil((quantile + tolerance) * len(delays)) + 1, len(delays))
    assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, sample):
    scoped_delays = run_sql_definition("scoped_delays", sample).to_pylist()
    groups = group_sorted_delays(scoped_delays, "route_id", "realtime_trip_start_date")
    actual = analysis.approx_delay_percentiles(spark, sample).collect()
    assert {row[:2]: row.prediction_count for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            assert_near_rank(estimate, groups[row[:2]], quantile, 0.005)


def test_sketch_rollup_median_rank_error_is_within_two_percent(spark, sample):
    groups = group_sorted_delays(
        run_sql_definition("scoped_delays", sample).to_pylist(), "stop_id"
    )
    actual = analysis.approx_median_rollup(spark, sample).collect()
    assert {row[:1]: row.prediction_count for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        assert_near_rank(row.median_seconds, groups[row[:1]], 0.5, 0.02)


def test_rollup_weights_sketches_by_row_count(spark):
    fact_df = spark.range(300_000).selectExpr(
        "'S' AS stop_id",
        "string(int(log2(id + 1))) AS route_id",
        "DATE '2026-11-02' AS realtime_trip_start_date",
        f"id AS {DELAY}",
    )
    sketches_df = sketches.build_delay_sketches(fact_df)
    assert max(len(row.sketch) for row in sketches_df.collect()) < 25_000
    (row,) = sketches.median_from_sketches(sketches_df, ["stop_id"]).collect()
    assert_near_rank(row.median_seconds, range(300_000), 0.5, 0.02)


def test_approx_distinct_counts_are_within_five_percent(spark, sample):
    history = pq.read_table(f"{sample}/rt_stop_updates.parquet").to_pylist()

    def count_distinct_by_stop(*columns: str) -> Counter:
        return Counter(
            key[0]
            for key in {(r["stop_id"], *(r[c] for c in columns)) for r in history}
        )

    trip_counts = count_distinct_by_stop("trip_id", "start_date")
    snapshot_counts = count_distinct_by_stop("feed_id", "feed_generated_at_epoch")
    actual = records(analysis.approx_distinct_trips(spark, sample))
    assert {r["stop_id"]: r["update_rows"] for r in actual} == Counter(
        r["stop_id"] for r in history
    )
    for row in actual:
        assert row["trip_estimate"] == pytest.approx(
            trip_counts[row["stop_id"]], rel=0.05, abs=2
        )
        assert row["snapshot_estimate"] == pytest.approx(
            snapshot_counts[row["stop_id"]], rel=0.05, abs=2
        )
