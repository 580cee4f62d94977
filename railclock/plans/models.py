"""The DAG of nineteen models that transforms raw tables into the dashboard's summaries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from railclock.frames import union_all
from railclock.operators import (
    delays,
    dimensions,
    matching,
    services,
    staging,
    summaries,
)
from railclock.operators.skew import ROWS_PER_SALT, find_hot_keys
from railclock.settings import TOLERANCE_SECONDS
from railclock.sources.partitions import captured_from
from railclock.sources.schemas import SUPPLEMENTED
from railclock.sources.tables import RawTables
from railclock.storage.scratch import materialize

UPDATES = "stage_stop_updates"
TRIPS = "realtime_trips"
COMPARISONS = "prediction_comparisons"
FACT = "fact_full_refresh"
SCOPE = "route_scope_seed"
SUMMARIES = ("route_delay_summary", "stop_route_delay_summary", "stop_delay_summary")

# The fact rows filtered to the route scope. Not in MODELS, but planned like a model.
SCOPED_FACT = "scoped_fact"

# Above this many service dates, an IN filter is no longer worthwhile.
MAX_LISTED_DATES = 1_000


@dataclass(frozen=True)
class Model:
    """An operator and its arguments, in order: raw tables, upstream models and options.

    ``inputs`` declares the model's dependencies. If set, ``reads`` names smaller inputs that
    give the same result and are passed to the operator instead.
    """

    operator: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()
    raw: tuple[str, ...] = ()
    options: tuple[str, ...] = ()
    reads: tuple[str, ...] = ()


def _summary_model(operator: Callable[..., DataFrame]) -> Model:
    return Model(operator, (FACT, SCOPE), options=("tolerance",), reads=(SCOPED_FACT,))


MODELS = {
    "stage_routes": Model(staging.stage_routes, raw=("routes",)),
    "stage_stops": Model(staging.stage_stops, raw=("stops",)),
    "stage_trips": Model(staging.stage_trips, raw=("trips",)),
    "stage_stop_times": Model(staging.stage_stop_times, raw=("stop_times",)),
    "stage_calendar": Model(staging.stage_calendar, raw=("calendar",)),
    "stage_calendar_dates": Model(
        staging.stage_calendar_dates, raw=("calendar_dates",)
    ),
    UPDATES: Model(staging.stage_stop_updates, raw=("stop_updates",)),
    SCOPE: Model(dimensions.validated_route_scope, raw=("route_scope", "routes")),
    "dim_routes": Model(dimensions.dim_routes, ("stage_routes",)),
    "dim_stops": Model(dimensions.dim_stops, ("stage_stops",)),
    "dim_trips": Model(dimensions.dim_trips, ("stage_trips",)),
    TRIPS: Model(matching.realtime_trips, (UPDATES,)),
    "active_services": Model(
        services.active_services,
        (UPDATES, "stage_calendar", "stage_calendar_dates"),
        reads=(TRIPS, "stage_calendar", "stage_calendar_dates"),
    ),
    "trip_matches": Model(
        matching.trip_matches, (TRIPS, "active_services", "stage_trips")
    ),
    COMPARISONS: Model(
        delays.prediction_comparisons,
        ("trip_matches", UPDATES, "stage_stop_times"),
        options=("own_route_only", "hot_trips"),
    ),
    FACT: Model(delays.with_delay, (COMPARISONS,)),
    "route_delay_summary": _summary_model(summaries.route_delay_summary),
    "stop_route_delay_summary": _summary_model(summaries.stop_route_delay_summary),
    "stop_delay_summary": _summary_model(summaries.stop_delay_summary),
}


def build_order() -> list[tuple[str, ...]]:
    """Sort model names topologically into layers that each depend only on earlier layers."""
    graph = TopologicalSorter({name: model.inputs for name, model in MODELS.items()})
    graph.prepare()
    layers = []
    while graph.is_active():
        layers.append(graph.get_ready())
        graph.done(*layers[-1])
    return layers


class Models(dict):
    """Model DataFrames over one set of raw tables, keyed by name: ``models["trip_matches"]``.

    Models are planned lazily on first access. Assigning a DataFrame to a name, such as the
    model's persisted table, overrides it for models planned afterwards. ``stop_updates``
    overrides the raw history, for example with recent captures only. All models read the same
    timetable snapshot, even if another is loaded concurrently.
    """

    def __init__(
        self,
        tables: RawTables,
        variant: str = SUPPLEMENTED,
        tolerance: int = TOLERANCE_SECONDS,
        stop_updates: DataFrame | None = None,
        own_route_only: bool = False,
    ):
        super().__init__()
        self.tables = tables.pinned()
        self.variant = variant
        self.stop_updates = stop_updates
        self.tolerance = tolerance
        self.own_route_only = own_route_only
        self.rows_per_salt = ROWS_PER_SALT

    def __missing__(self, name: str) -> DataFrame:
        if name == TRIPS:
            self[name] = self.trip_sizes.select(*matching.TRIP_COLUMNS)
        elif name == SCOPED_FACT:
            self[name] = self.scoped_fact()
        else:
            self[name] = self.plan(name)
        return self[name]

    @cached_property
    def trip_sizes(self) -> DataFrame:
        """Update counts per realtime trip, materialized because matching reads them repeatedly."""
        return materialize(matching.trip_sizes(self[UPDATES]))

    @cached_property
    def hot_trips(self) -> DataFrame | None:
        """Trips with enough updates or matches to need a salted join."""
        if "trip_matches" not in self:
            self.materialized("trip_matches")
        sizes = delays.estimate_join_sizes(self.trip_sizes, self["trip_matches"])
        return find_hot_keys(sizes, "joined_rows", self.rows_per_salt)

    def plan(self, name: str) -> DataFrame:
        """Build a new query plan for a model from its inputs."""
        model = MODELS[name]
        options = {option: getattr(self, option) for option in model.options}
        inputs = (self[input_name] for input_name in model.reads or model.inputs)
        return model.operator(*map(self.raw, model.raw), *inputs, **options)

    def is_given(self, name: str) -> bool:
        """Return whether a model's DataFrame is already set, ruling out pushdown into its plan."""
        return name in self

    def scoped_fact(self, history: DataFrame | None = None) -> DataFrame:
        """Return in-scope fact rows. Other routes are filtered out before the history join.

        ``history`` is a subset of the raw history containing all required predictions. Trips
        are still derived from the full history.
        """
        if self.is_given(FACT):
            return dimensions.filter_to_route_scope(self[FACT], self[SCOPE])
        updates = (
            self[UPDATES] if history is None else staging.stage_stop_updates(history)
        )
        return union_all(self._fact_branches(updates, self[SCOPE]))

    def per_trip(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform``, which must process each trip independently, to the fact table.

        Regular and hot trips are processed separately, so the former keep their join partitioning.
        """
        if self.is_given(FACT):
            return transform(self[FACT])
        return union_all(map(transform, self._fact_branches(self[UPDATES])))

    def replacing(
        self, overrides: Mapping[str, DataFrame], model_to_replan: str
    ) -> "Models":
        """Return a copy with ``model_to_replan`` invalidated and ``overrides`` applied."""
        models = Models(self.tables, self.variant, self.tolerance, self.stop_updates)
        models.update(self.copy())
        models.pop(model_to_replan, None)
        models.update(overrides)
        return models

    def materialized(self, name: str) -> DataFrame:
        """Materialize a model so that repeated reads do not recompute it."""
        self[name] = materialize(self[name])
        return self[name]

    def raw(self, table: str) -> DataFrame:
        """Return a raw table, using the timetable variant and any ``stop_updates`` override."""
        if table == "route_scope":
            return self.tables.route_scope()
        if table != "stop_updates":
            return self.tables.timetable(table, self.variant)
        return (
            self.tables.stop_updates()
            if self.stop_updates is None
            else self.stop_updates
        )

    def captured_from(self, start: datetime) -> "Models":
        """Return models for captures at or after ``start``. Cost scales with those captures.

        Older captures are still needed because they may report a recent trip under another
        route. That lookup is limited to the recent service dates by a predicate on the raw
        date string, which is pushed down to the scan.
        """
        history = self.raw("stop_updates")
        recent_updates = captured_from(history, start)
        recent_models = Models(
            self.tables,
            self.variant,
            self.tolerance,
            recent_updates,
            self.own_route_only,
        )
        trips = recent_models[TRIPS]
        date_strings = services.get_service_dates(trips).selectExpr(
            "replace(string(service_date), '-')"
        )
        dates = [
            date_string for (date_string,) in date_strings.take(MAX_LISTED_DATES + 1)
        ]
        if len(dates) <= MAX_LISTED_DATES:
            history = history.filter(col("start_date").isin(dates))
        older_updates = staging.stage_stop_updates(
            history.filter(col("ingested_at_utc") < start)
        )
        older_trips = matching.realtime_trips(older_updates).join(
            trips, ["trip_id", "start_date"], "left_semi"
        )
        recent_models[TRIPS] = materialize(trips.unionByName(older_trips).distinct())
        return recent_models

    def _fact_branches(
        self, updates: DataFrame, scope: DataFrame | None = None
    ) -> list[DataFrame]:
        options = {
            option: getattr(self, option) for option in MODELS[COMPARISONS].options
        }
        matches = self["trip_matches"]
        stop_times = self["stage_stop_times"]
        if scope is not None:
            matches = dimensions.filter_to_route_scope(matches, scope)
        branches = delays.build_comparison_branches(
            matches, updates, stop_times, **options
        )
        return [delays.with_delay(branch) for branch in branches]
