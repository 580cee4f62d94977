"""Data quality check counts per model slice, with running totals per model."""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from railclock.frames import union_all
from railclock.plans.slices import SLICINGS, Slices
from railclock.quality.tallies import (
    ROW_COUNT_MEASURE,
    CHECK_COUNTS_SCHEMA,
    sum_check_counts,
)
from railclock.storage.table import Table, Version

TOTALS_PARTITION = -1


class CheckCountStore:
    """A table of check counts partitioned by day, with an extra partition for the totals.

    When slices are recounted, their old counts are subtracted from the totals and the new counts
    are added, so full-history checks read only the days that changed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, f"{CHECK_COUNTS_SCHEMA}, day bigint", col("day")
        )

    def basis(self) -> dict:
        """Return the state of the source data recorded by the last commit."""
        return self.table.progress() or {}

    def rows_per_slice(self, model: str, slices: Collection[int]) -> dict[int, int]:
        """Return the stored row counts for the given slices of a model, omitting empty slices."""
        counts_df = self._slices_among({model: slices}).filter(
            _slice_predicate({model: slices})
        )
        return dict(
            counts_df.filter(col("measure") == ROW_COUNT_MEASURE)
            .select("slice", "tally")
            .collect()
        )

    def totals_with(
        self, new_counts_df: DataFrame, recounted: Mapping[str, Slices]
    ) -> DataFrame:
        """Compute the totals with new counts for the ``recounted`` slices, without storing them."""
        full_recounts = {
            model: None for model, slices in recounted.items() if slices is None
        }
        partial_recounts = {
            model: slices for model, slices in recounted.items() if slices
        }
        retained_df = self.table.read_partitions([TOTALS_PARTITION]).filter(
            ~_slice_predicate(full_recounts)
        )
        stale_df = self._slices_among(partial_recounts).filter(
            _slice_predicate(partial_recounts)
        )
        negated_df = stale_df.withColumn("tally", -col("tally"))
        return sum_check_counts(
            union_all(df.drop("day") for df in (retained_df, negated_df, new_counts_df))
        )

    def prepare(
        self, new_counts_df: DataFrame, recounted: Mapping[str, Slices]
    ) -> Version:
        """Stage new counts and their totals. Readers do not see them until they are committed."""
        slices_by_model = {
            model: recounted[model] for model in recounted if model in SLICINGS
        }
        day = coalesce(*(when(col("model") == m, s.day()) for m, s in SLICINGS.items()))
        totals_columns = {"slice": lit(None).cast("long"), "day": lit(TOTALS_PARTITION)}
        dfs = [
            new_counts_df.filter(col("slice").isNotNull()).withColumn("day", day),
            self._slices_among(slices_by_model).filter(
                ~_slice_predicate(slices_by_model)
            ),
            self.totals_with(new_counts_df, recounted).withColumns(totals_columns),
        ]
        staged = self.table.prepare(union_all(dfs))
        days = _get_affected_days(slices_by_model)
        return (
            staged
            if days is None
            else self.table.over_current(staged, also={TOTALS_PARTITION, *days})
        )

    def commit(self, staged: Version, source_state: dict) -> None:
        """Publish staged counts, recording the ``source_state`` they were computed from."""
        self.table.publish(staged._replace(progress=source_state))

    def _slices_among(self, slices_by_model: Mapping[str, Slices]) -> DataFrame:
        """Read all counts from the day partitions containing the given slices."""
        if (days := _get_affected_days(slices_by_model)) is None:
            return self.table.read(
                lambda fragment: fragment.partition != TOTALS_PARTITION
            )
        return self.table.read_partitions(days)


def _get_affected_days(slices_by_model: Mapping[str, Slices]) -> set[int] | None:
    if None in slices_by_model.values():
        return None
    return {
        SLICINGS[model].day_of(n)
        for model, slices in slices_by_model.items()
        for n in slices
    }


def _slice_predicate(slices_by_model: Mapping[str, Slices]) -> Column:
    predicates = (
        (col("model") == model) & (slices is None or col("slice").isin(*slices))
        for model, slices in slices_by_model.items()
        if slices is None or slices
    )
    return reduce(or_, predicates, lit(False))
