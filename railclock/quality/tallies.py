"""Aggregate counts from which check results are derived.

Each count is keyed by ``model`` and ``measure`` (a check name or :data:`ROW_COUNT_MEASURE`).
Not-null checks count rows, uniqueness checks count duplicate keys, and accepted-values and
relationship checks count rows per ``value``. Counts are additive across slices of a model and
do not depend on any parent table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from railclock.frames import union_all
from railclock.operators.upsert import find_duplicate_keys
from railclock.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Unique,
    UniqueGrain,
    filter_checks_by_type,
)

ROW_COUNT_MEASURE = "rows"
CHECK_COUNTS_SCHEMA = (
    "model string, slice bigint, measure string, value string, tally bigint"
)


def compute_check_counts(
    model: str, df: DataFrame, checks: Sequence[Check], slice_expr: Column | None
) -> DataFrame:
    """Compute partial counts per slice for one model's checks, to be summed later.

    Requires one scan of ``df``, plus one per grain check.
    """
    sliced_df = df.withColumn(
        "slice", (lit(None) if slice_expr is None else slice_expr).cast("long")
    )
    null_checks = filter_checks_by_type(NotNull, checks)
    value_checks = [
        check for check in checks if not isinstance(check, NotNull | UniqueGrain)
    ]
    columns = list(dict.fromkeys(check.column for check in value_checks))
    count_exprs = [expr("count(*) AS row_count")] + [
        expr(f"count_if(`{check.column}` IS NULL AND ({check.where})) AS nulls_{index}")
        for index, check in enumerate(null_checks)
    ]
    if len(columns) > 1:
        grouped = sliced_df.groupingSets(
            [("slice", name) for name in columns], "slice", *columns
        )
        grouping_flags = ", ".join(f"grouping(`{name}`)" for name in columns)
        grouping_index = expr(f"array_position(array({grouping_flags}), 0Y) - 1")
    else:
        grouped = sliced_df.groupBy("slice", *columns)
        grouping_index = lit(0)
    aggregated_df = grouped.agg(*count_exprs, grouping_index.alias("grouped_by"))

    # Every row appears in each grouping set, so take row and null counts from the first set only.
    structs = [_count_struct_sql(ROW_COUNT_MEASURE, 0, "row_count")]
    structs += [
        _count_struct_sql(check.name, 0, f"nulls_{index}")
        for index, check in enumerate(null_checks)
    ]
    for index, check in enumerate(value_checks):
        value_sql = f"string(`{check.column}`)"
        column_index = columns.index(check.column)
        if isinstance(check, Unique):
            structs.append(
                _count_struct_sql(
                    check.name,
                    column_index,
                    f"int({value_sql} IS NOT NULL AND row_count > 1)",
                )
            )
        elif isinstance(check, AcceptedValues):
            aggregated_df = aggregated_df.withColumn(
                f"ok_{index}", col(check.column).isin(*check.allowed)
            )
            structs.append(
                _count_struct_sql(
                    check.name,
                    column_index,
                    f"if(NOT ok_{index}, row_count, 0)",
                    value_sql,
                )
            )
        else:
            structs.append(
                _count_struct_sql(
                    check.name,
                    column_index,
                    f"nvl2({value_sql}, row_count, 0)",
                    value_sql,
                )
            )
    count_dfs = [
        aggregated_df.selectExpr("slice", f"inline(array({', '.join(structs)}))")
    ]
    for check in filter_checks_by_type(UniqueGrain, checks):
        duplicates_df = find_duplicate_keys(sliced_df, ["slice", *check.key])
        select_exprs = f"{check.name!r} AS measure", "NULL AS value", "1L AS tally"
        count_dfs.append(duplicates_df.selectExpr("slice", *select_exprs))
    return (
        union_all(count_dfs).filter("tally > 0").selectExpr(f"{model!r} AS model", "*")
    )


def are_checks_additive(checks: Sequence[Check], slice_columns: Sequence[str]) -> bool:
    """Return whether every unique key includes a slice-determining column, so it cannot span slices."""
    keys = [check.key for check in filter_checks_by_type(UniqueGrain, checks)]
    keys += [[check.column] for check in filter_checks_by_type(Unique, checks)]
    return all(set(key) & set(slice_columns) for key in keys)


def sum_check_counts(counts_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Sum counts by model, measure, value and any ``extra_columns``, dropping zero totals."""
    totals_df = counts_df.groupBy("model", *extra_columns, "measure", "value").agg(
        F.sum("tally").alias("tally")
    )
    return totals_df.filter("tally != 0")


def _count_struct_sql(
    measure: str, column_index: int, count_sql: str, value_sql: str = "string(NULL)"
) -> str:
    count_sql = f"bigint(if(grouped_by = {column_index}, {count_sql}, 0))"
    return f"struct({measure!r} AS measure, {value_sql} AS value, {count_sql} AS tally)"
