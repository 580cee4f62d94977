"""Directory layout and table access for the target warehouse."""

from collections.abc import Sequence
from copy import copy
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from railclock.frames import to_ddl
from railclock.operators.delays import prediction_comparisons
from railclock.operators.matching import TRIP_COLUMNS
from railclock.operators.staging import stage_stop_updates
from railclock.plans.models import COMPARISONS, FACT, MODELS, TRIPS, UPDATES, Models
from railclock.plans.slices import SLICINGS
from railclock.quality.declared import SUMMARY_SCHEMAS
from railclock.sources import schemas
from railclock.sources.partitions import day_partition
from railclock.sources.tables import RawTables, SourceFolder, SourceFingerprints
from railclock.storage.fact import StoredFact
from railclock.storage.folders import compute_digest, list_names, qualify_path
from railclock.storage.history import History
from railclock.storage.journal import AppendOnlyTable
from railclock.storage.ledger import CheckCountStore
from railclock.storage.table import Table
from railclock.storage.timetable import Loads, TimetableStore
from railclock.storage.versions import VersionStore

# These models are computed on read. Materializing them would add two copies of the history.
VIEWS = (UPDATES, COMPARISONS)


class Warehouse(RawTables):
    """All data persisted by the jobs, under one root directory::

        history/, history_compacted/  ingested predictions
        timetable/                    loaded timetable
        seeds/route_scope             loaded route list
        source/                       source location metadata
        fact/                         delay fact table, its quarantine table and its histogram
        models/<name>                 all other models, except the two views
        quality/ledger                quality check counts and the last build's inputs
        reports/<name>                check results, ingestion decisions, rejected deliveries
        streams/<name>                tables maintained by streaming jobs
        checkpoints/<name>            streaming checkpoints
        fitted/<name>                 fitted statistical models

    A read-only ``source`` supplies the existing history, and any timetable table or route
    list that has not been loaded here. It defaults to the source of the last build.
    """

    def __init__(self, spark: SparkSession, root: str, source: RawTables | None = None):
        super().__init__(spark, root)
        self.sources = VersionStore(spark, f"{root}/source")
        self.source = source or self._recorded_source()
        self.history = History(spark, f"{root}/history", self.source)
        self.timetables = TimetableStore(spark, f"{root}/timetable")
        self.route_list = Table(
            spark, f"{root}/seeds/route_scope", schemas.ROUTE_SCOPE_SCHEMA
        )
        self.fact = StoredFact(spark, f"{root}/fact")
        self.ledger = CheckCountStore(spark, f"{root}/quality/ledger")
        self.pinned_loads: Loads | None = None

    def record_source(self) -> None:
        """Persist the source location so the warehouse can be reopened without specifying it."""
        if self.source is not None:
            root = qualify_path(self.spark, self.source.root)
            metadata = {
                "root": root,
                "is_warehouse": isinstance(self.source, Warehouse),
            }
            if metadata != self.sources.current()[1]:
                self.sources.publish(self.sources.begin(), metadata)

    def model(self, name: str) -> Table:
        """Return a model's table, partitioned by slice if the model grows over time."""
        if name == FACT:
            return self.fact.table
        schema = to_ddl(SUMMARY_SCHEMAS[name]) if name in SUMMARY_SCHEMAS else None
        partition_by = SLICINGS[name].number() if name in SLICINGS else None
        return Table(self.spark, f"{self.root}/models/{name}", schema, partition_by)

    def has_model(self, name: str) -> bool:
        """Return whether a model is published. Comparisons are published with the fact table."""
        if name == COMPARISONS:
            return all(map(self.has_model, (*MODELS[name].inputs, FACT)))
        if name == UPDATES:
            return self.source is not None or self.history.journal.exists()
        return self.model(name).exists()

    def read_model(self, name: str) -> DataFrame:
        """Read a published model. The two views always cover the full history."""
        if name == UPDATES:
            return stage_stop_updates(self.stop_updates())
        if name == COMPARISONS:
            return prediction_comparisons(*map(self.read_model, MODELS[name].inputs))
        if name == TRIPS:
            return self.model(name).read().select(*TRIP_COLUMNS)
        return self.fact.read() if name == FACT else self.model(name).read()

    def register_views(self) -> None:
        """Register the current snapshot of each table as a temporary view.

        Models and reports use their own names; streaming tables use ``stream_<name>``.
        """
        for name in filter(self.has_model, MODELS):
            self.read_model(name).createOrReplaceTempView(name)
        for name in list_names(self.spark, f"{self.root}/reports"):
            if (report := self.report(name)).exists():
                report.read().createOrReplaceTempView(name)
        for name in list_names(self.spark, f"{self.root}/streams"):
            if (table := self.stream_table(name)).exists():
                table.read().createOrReplaceTempView(f"stream_{name}")

    def report(
        self, name: str, schema: str | None = None, by: Sequence[str] = ()
    ) -> AppendOnlyTable:
        """Return an append-only table for a job's results, partitioned on the ``by`` columns."""
        return AppendOnlyTable(self.spark, f"{self.root}/reports/{name}", schema, by)

    def stream_table(
        self, name: str, schema: str | None = None, day: Column | None = None
    ) -> Table:
        """Return a streaming job's table, partitioned by the ``day`` number if given."""
        partition_by = None if day is None else day_partition(day)
        return Table(self.spark, f"{self.root}/streams/{name}", schema, partition_by)

    def fitted(self, name: str) -> str:
        """Return the directory for the fitted versions of a statistical model."""
        return f"{self.root}/fitted/{name}"

    def superseded(self) -> list[str]:
        """List the unreferenced files and directories that a retention job can delete."""
        table_paths = [
            path
            for subdir in ("seeds", "fact", "models", "quality", "streams")
            for name in list_names(self.spark, f"{self.root}/{subdir}")
            for path in Table(self.spark, f"{self.root}/{subdir}/{name}").superseded()
        ]
        return [*self.history.superseded(), *self.timetables.superseded(), *table_paths]

    def pinned(self) -> Self:
        pinned = copy(self)
        pinned.pinned_loads = self._loads()
        pinned.source = self.source and self.source.pinned()
        return pinned

    def stamps(self) -> SourceFingerprints:
        upstream = (
            self.source.stamps() if self.source else SourceFingerprints("", "", "")
        )
        return SourceFingerprints(
            archive=self.source.history_stamp() if self.source else "",
            timetable=compute_digest([self._loads(), upstream.timetable]),
            route_list=compute_digest(
                self.route_list.versions.current()[0] or upstream.route_list
            ),
        )

    def history_stamp(self) -> str:
        appends = self.history.listing().appends_per_day()
        return compute_digest([self.stamps().archive, sorted(appends.items())])

    def stop_updates(self) -> DataFrame:
        return self.history.read_with_partitions()

    def stream_stop_updates(self, start_metadata_path: str, **options) -> DataFrame:
        return self.history.read_stream(start_metadata_path, **options)

    def timetable(self, table: str, variant: str = schemas.SUPPLEMENTED) -> DataFrame:
        loads = self._loads()
        variant = schemas.resolve_variant(table, variant)
        if table in loads.get(variant, {}):
            return self.timetables.read(loads, variant, table).drop("folder_id")
        return self._source_of(f"{variant} {table}").timetable(table, variant)

    def route_scope(self) -> DataFrame:
        if self.route_list.exists():
            return self.route_list.read()
        return self._source_of("route list").route_scope()

    def captures(self) -> DataFrame:
        return self._source_of("landed captures").captures()

    def delivered_files(self) -> DataFrame:
        return self._source_of("delivered timetable files").delivered_files()

    def release_files(self) -> DataFrame:
        return self._source_of("timetable release").release_files()

    def _loads(self) -> Loads:
        return (
            self.timetables.loads() if self.pinned_loads is None else self.pinned_loads
        )

    def _recorded_source(self) -> RawTables | None:
        if not (metadata := self.sources.current()[1]):
            return None
        return (Warehouse if metadata["is_warehouse"] else SourceFolder)(
            self.spark, metadata["root"]
        )

    def _source_of(self, dataset_name: str) -> RawTables:
        if self.source is None:
            raise FileNotFoundError(
                f"{self.root} has no {dataset_name}, and no source was named"
            )
        return self.source


class PublishedModels(Models):
    """Models read from a warehouse. Unpublished models are derived from their inputs."""

    tables: Warehouse

    def __missing__(self, name: str) -> DataFrame:
        if not self._is_stored(name):
            return super().__missing__(name)
        self[name] = self.tables.read_model(name)
        return self[name]

    def is_given(self, name: str) -> bool:
        return name in self or self._is_stored(name)

    def materialized(self, name: str) -> DataFrame:
        return self[name] if self._is_stored(name) else super().materialized(name)

    def _is_stored(self, name: str) -> bool:
        return name in MODELS and name not in VIEWS and self.tables.has_model(name)
