"""Test helpers for evaluating Spark expressions and collecting and comparing rows."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from railclock.frames import create_local_dataframe
from railclock.queries.definitions import load_definition
from railclock.sources.schemas import TIMETABLE_COLUMNS


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dicts, with timestamps in UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    utc_fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in arrow_table.schema
    ]
    return arrow_table.cast(pa.schema(utc_fields)).to_pylist()


def to_multiset(rows: DataFrame | pa.Table | Iterable) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame | pa.Table):
        rows = records(rows)
    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in values
    )


def evaluate(
    spark: SparkSession, expression: Column, schema: str, inputs: Iterable
) -> list:
    """Evaluate a column expression for each input value or tuple, preserving input order."""
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    indexed_rows = [(position, *row) for position, row in enumerate(rows)]
    df = create_local_dataframe(
        spark, indexed_rows, f"position int, {schema}"
    ).repartition(1)
    results = records(df.select("position", expression.alias("value")))
    return [row["value"] for row in sorted(results, key=lambda row: row["position"])]


def run_sql_definition(name: str, source: str) -> pa.Table:
    """Run a SQL definition against a source directory using in-process DuckDB."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in (
            "rt_stop_updates",
            "route_scope",
            *(f"gtfs_{t}" for t in TIMETABLE_COLUMNS),
        ):
            conn.read_parquet(str(Path(source) / f"{table}.parquet")).create_view(table)
        return conn.sql(load_definition(name)).to_arrow_table()
