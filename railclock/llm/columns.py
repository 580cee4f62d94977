"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    split,
    struct,
    transform,
    xxhash64,
)

# Words are delimited by ASCII whitespace only: space, tab, LF, VT, FF and CR.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise recompute it for every array element that ``body`` iterates over.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return array_remove(split(null_to_empty(text), WHITESPACE_PATTERN), "")


def document_key() -> Column:
    """Build a non-null composite key that distinguishes documents with null or duplicate IDs.

    Keys sort by ``doc_id``, nulls last. Rows with the same ID and text share a key.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
