"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from railclock.frames import create_local_dataframe

DOCUMENT_ARROW_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\nthree",
    " leading and trailing space ",
    "no\xa0break spaces　are\x85letters here",
    "ÉÀ éà İı ß 中文 😀 é",
    "x" * 3000,
    "again " * 500,
]


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate a reproducible list of random synthetic words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def replace_random_words(
    words: Sequence[str], seed: int, num_replacements: int
) -> list[str]:
    """Return a copy of ``words`` with new words at randomly chosen positions."""
    rng, result = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), num_replacements):
        result[index] = f"n{rng.randrange(10**6)}"
    return result


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in the ``extra_schema`` DDL."""
    return create_local_dataframe(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )


def write_documents(path: Path, rows: Iterable[Sequence]) -> None:
    """Write rows of ``doc_id`` and ``text`` as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(DOCUMENT_ARROW_SCHEMA.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, DOCUMENT_ARROW_SCHEMA), path)


def read_table_rows(corpus_dir: str, name: str = "documents") -> list[dict]:
    """Read all rows of a Parquet table in a corpus directory."""
    return pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()


def run_sql(query: str, corpus_dir: str) -> pa.Table:
    """Run a DuckDB query against the documents table in a corpus directory."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).to_arrow_table()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    """Return the distinct ``size``-word shingles. A shorter, non-empty text is one shingle."""
    words = split_words(text)
    starts = range(max(len(words) - size + 1, min(len(words), 1)))
    return {tuple(words[start : start + size]) for start in starts}


def find_connected_components(items: Sequence[Hashable], has_edge: Callable) -> dict:
    """Map each item to its connected component by brute-force pairwise comparison."""
    components = {item: {item} for item in items}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
