"""Helpers for directories and small files on any Hadoop-compatible file system."""

import hashlib
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path, making it independent of the working directory and default file system."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return []
    statuses = file_system.listStatus(jvm_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        entry.rpartition("/")[2] for entry in _java_array_to_strings(spark, paths)
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each file Spark listed for ``df``, without collecting into Python."""
    spark = df.sparkSession
    paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toSeq()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def fingerprint_paths(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a fingerprint that changes when any of the files or directories is replaced or grows."""
    file_stats = []
    for path in paths:
        file_system, jvm_path = hadoop_path(spark, path)
        if file_system.exists(jvm_path):
            status = file_system.getFileStatus(jvm_path)
            size = file_system.getContentSummary(jvm_path).getLength()
            file_stats.append(
                (status.getPath().toString(), status.getModificationTime(), size)
            )
    return compute_digest(file_stats)


def compute_digest(value: object) -> str:
    """Return a truncated SHA-256 digest of a plain Python value's ``repr``."""
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return None
    with closing(file_system.open(jvm_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    file_system, jvm_path = hadoop_path(spark, path)
    overwrite_text(spark, f"{path}.draft", text)
    if not file_system.rename(jvm_path.suffix(".draft"), jvm_path):
        raise OSError(f"could not create {path}")


def overwrite_text(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small text file in place. Concurrent readers may see a partial write."""
    file_system, jvm_path = hadoop_path(spark, path)
    with closing(file_system.create(jvm_path, True)) as stream:
        stream.write(text.encode())


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    """Convert a Java array to strings in bulk, avoiding a Py4J call per element."""
    elements = getattr(spark._jvm, "scala.Predef").genericWrapArray(java_array)
    joined = elements.mkString("\0")
    return joined.split("\0") if joined else []
