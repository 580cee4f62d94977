"""The five data quality check types and the queries that find their violations.

Checks of the same type are batched, so a suite needs a few shuffles in total rather
than a few per check. An empty result means that the checks pass.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from railclock.frames import union_all
from railclock.operators.upsert import find_duplicate_keys

Tables = Mapping[str, DataFrame]
SEVERITIES = ("warn", "error")
CHECK_NUMBER = "check_number"


@dataclass(frozen=True)
class Check:
    """Base class for a check on a model column. ``severity`` is the status reported on failure."""

    check_type: ClassVar[str]
    model: str
    column: str
    severity: str = field(default="error", kw_only=True)

    def __post_init__(self):
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"the severity must be one of {SEVERITIES}, got {self.severity!r}"
            )

    @property
    def name(self) -> str:
        """The check's identifier within a suite: ``model.check_type.column``."""
        return f"{self.model}.{self.check_type}.{self.column}"

    @property
    def reads(self) -> set[str]:
        """The models that the check depends on."""
        return {self.model}


@dataclass(frozen=True)
class NotNull(Check):
    """Check that the column is non-null in every row matching the SQL predicate ``where``."""

    check_type = "not_null"
    where: str = "true"


@dataclass(frozen=True)
class Unique(Check):
    """Check that the column has no duplicate values. Nulls are ignored."""

    check_type = "unique"


@dataclass(frozen=True)
class UniqueGrain(Check):
    """Check that the ``key`` columns uniquely identify each row. Nulls compare as equal."""

    check_type = "unique_grain"
    column: str = field(default="*", kw_only=True)
    key: tuple[str, ...]


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that every value is in ``allowed``. Nulls are ignored."""

    check_type = "accepted_values"
    allowed: tuple


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity against ``parent``. ``parent_column`` defaults to ``column``."""

    check_type = "relationships"
    parent: str
    parent_column: str | None = None

    @property
    def reads(self) -> set[str]:
        return {self.model, self.parent}


Kind = TypeVar("Kind", bound=Check)


def filter_checks_by_type(
    check_class: type[Kind], checks: Iterable[Check]
) -> list[Kind]:
    """Return the checks that are instances of ``check_class``."""
    return [check for check in checks if isinstance(check, check_class)]


def find_null_rows(
    tables: Tables, checks: Sequence[NotNull], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per not-null violation, with ``extra_columns`` from the failing row."""
    violation_dfs = []
    for model in dict.fromkeys(check.model for check in checks):
        predicates = {
            index: f"(`{check.column}` IS NULL AND ({check.where}))"
            for index, check in enumerate(checks)
            if check.model == model
        }
        indices_sql = ", ".join(
            f"if({predicate}, {index}, NULL)" for index, predicate in predicates.items()
        )
        invalid_df = tables[model].filter(" OR ".join(predicates.values()))
        violation_dfs.append(
            invalid_df.selectExpr(
                f"explode(array({indices_sql})) AS {CHECK_NUMBER}", *extra_columns
            )
        )
    return _with_check_metadata(
        union_all(violation_dfs).dropna(subset=CHECK_NUMBER), checks
    )


def find_duplicate_values(tables: Tables, checks: Sequence[Unique]) -> DataFrame:
    """Return each duplicate ``value`` with its ``row_count``."""
    values_df = _union_column_values(
        (tables[check.model], check.column) for check in checks
    )
    return _with_check_metadata(
        _count_values(values_df).filter("row_count > 1"), checks
    )


def find_grain_violations(tables: Tables, checks: Sequence[UniqueGrain]) -> DataFrame:
    """Return the ``row_count`` of each duplicate key."""
    counts_df = union_all(
        find_duplicate_keys(tables[check.model], check.key).selectExpr(
            f"{index} {CHECK_NUMBER}", "row_count"
        )
        for index, check in enumerate(checks)
    )
    return _with_check_metadata(counts_df, checks)


def find_unaccepted_values(
    tables: Tables, checks: Sequence[AcceptedValues]
) -> DataFrame:
    """Return each ``value`` outside the allowed set, with its ``row_count``."""
    values_df = _union_column_values(
        (
            tables[check.model].filter(~col(check.column).isin(*check.allowed)),
            check.column,
        )
        for check in checks
    )
    return _with_check_metadata(_count_values(values_df), checks)


def find_orphan_values(tables: Tables, checks: Sequence[Relationship]) -> DataFrame:
    """Return each ``value`` missing from its parent table, with its ``row_count``.

    Values are aggregated before the anti join, so a hot key is looked up only once.
    """
    child_df = _count_values(
        _union_column_values((tables[check.model], check.column) for check in checks)
    )
    parent_df = _union_column_values(
        (tables[c.parent], c.parent_column or c.column) for c in checks
    )
    return _with_check_metadata(
        child_df.join(parent_df.distinct(), [CHECK_NUMBER, "value"], "left_anti"),
        checks,
    )


def _union_column_values(columns: Iterable[tuple[DataFrame, str]]) -> DataFrame:
    """Union the non-null values of each check's column as strings, tagged with the check index."""
    return union_all(
        df.selectExpr(f"{index} AS {CHECK_NUMBER}", f"string(`{column}`) AS value")
        for index, (df, column) in enumerate(columns)
    ).dropna(subset="value")


def _count_values(values_df: DataFrame) -> DataFrame:
    return values_df.groupBy(CHECK_NUMBER, "value").agg(count("*").alias("row_count"))


def _with_check_metadata(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Replace each check index with the check's ``model``, ``column_name`` and ``severity``."""
    metadata_sql = ", ".join(
        f"struct({check.model!r} model, {check.column!r} column_name, {check.severity!r} severity)"
        for check in checks
    )
    enriched_df = df.withColumn(
        CHECK_NUMBER, expr(f"array({metadata_sql})[{CHECK_NUMBER}]")
    )
    return enriched_df.select(f"{CHECK_NUMBER}.*", "*").drop(CHECK_NUMBER)
