"""Intermediate results, kept in the cluster's shared ``spark.checkpoint.dir``.

They outlive any executor. Each is removed when the enclosing :func:`scratch_scope` ends,
or else when the application does.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from railclock.session import is_local
from railclock.storage.folders import hadoop_path

_folders_in_scope: ContextVar[list | None] = ContextVar(
    "folders_in_scope", default=None
)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once.

    This truncates the lineage, enables column pruning for each consumer, and gives Spark a
    measured size for deciding whether to broadcast.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch directory accessible to all executors."""
    path = f"{_get_shared_root(spark)}/railclock-{uuid.uuid4().hex}"
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)
    scoped_folders = _folders_in_scope.get()
    if scoped_folders is None:
        file_system.deleteOnExit(jvm_path)
    else:
        scoped_folders.append((file_system, jvm_path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block or decorated function."""
    scoped_folders: list = []
    token = _folders_in_scope.set(scoped_folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for file_system, jvm_path in scoped_folders:
            file_system.delete(jvm_path, True)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
