"""Helpers that resolve entry point paths to raw tables, models and warehouses."""

from pyspark.sql import DataFrame, SparkSession

from railclock.analysis.predictions import latest_predictions
from railclock.plans.models import SCOPED_FACT, Models
from railclock.settings import TOLERANCE_SECONDS
from railclock.sources.tables import RawTables, SourceFolder
from railclock.storage.scratch import create_scratch_folder
from railclock.storage.warehouse import PublishedModels, Warehouse

# A source folder path, or an existing RawTables instance such as a warehouse.
Source = str | RawTables


def open_tables(spark: SparkSession, source: Source) -> RawTables:
    """Return the raw tables for a source."""
    return source if isinstance(source, RawTables) else SourceFolder(spark, source)


def open_models(
    spark: SparkSession, source: Source, tolerance: int = TOLERANCE_SECONDS
) -> Models:
    """Return the models for a source. A warehouse's published models are read, not recomputed."""
    models_cls = PublishedModels if isinstance(source, Warehouse) else Models
    return models_cls(open_tables(spark, source), tolerance=tolerance)


def open_warehouse(
    spark: SparkSession, source: Source, target: str | None
) -> Warehouse:
    """Open a warehouse backed by ``source`` at ``target``, defaulting to a scratch folder."""
    return Warehouse(
        spark, target or create_scratch_folder(spark), open_tables(spark, source)
    )


def scoped_fact(models: Models) -> DataFrame:
    """Return the fact table filtered to the dashboard's routes."""
    return models[SCOPED_FACT]


def get_latest_predictions(models: Models) -> DataFrame:
    """Return the latest usable prediction for each trip and stop."""
    return models.per_trip(latest_predictions)
