"""Exact deduplication of an append-only document folder with stateful streaming.

Each text is read once to compute its digest, and the occurrence is logged. A streaming aggregation
keeps one state entry per digest in RocksDB: the retained document, the group size, and the file and
row of the first occurrence. There is no watermark, so state never expires and duplicates are
detected however late they arrive. When digests match, both texts are fetched by their locators
and compared in full, so a hash collision never merges different texts. Occurrences are partially
aggregated before the shuffle, so a large duplicate group contributes only one row per task.
No Python runs on the executors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    current_timestamp,
    regexp_replace,
    sha2,
    struct,
    unhex,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from railclock.llm.columns import null_to_empty
from railclock.llm.relational import (
    skew_aware_lookup_join,
    session_settings,
    stored,
    materialize_with_cleanup,
)
from railclock.sources.files import read_parquet_stream
from railclock.storage.scratch import create_scratch_folder, scratch_scope
from railclock.storage.table import Table

DOCUMENTS_SCHEMA = "doc_id long, text string"
LOCATOR_FIELD = "locator struct<file: string, row: long>"
OCCURRENCES_SCHEMA = f"doc_id long, digest binary, {LOCATOR_FIELD}, logged_at long"
COLLISIONS_SCHEMA = f"digest binary, {LOCATOR_FIELD}, content string"
ENTRY_SCHEMA = (
    f"struct<keeper struct<unnamed boolean, doc_id long, {LOCATOR_FIELD}>, group_size long,"
    f" witness struct<logged_at long, {LOCATOR_FIELD}>, last_logged_at long>"
)

FILES_PER_BATCH = 10_000
MOST_BROADCAST_LOCATORS = 100_000
MOST_NAMED_FILES = 1_000

# Matches any run of whitespace that is not already a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_STORE_CONF = {
    f"{STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Each call runs one micro-batch, so unload a partition's state store as soon as it commits.
    f"{STATE_STORE_PREFIX}.unloadOnCommit": "true",
    # Share one memory budget across an executor's partitions, and disable disk preallocation.
    f"{STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space. Null becomes an empty string."""
    return regexp_replace(null_to_empty(text), IRREGULAR_WHITESPACE_PATTERN, " ")


def sha256(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text."""
    return unhex(sha2(content, 256))


class DedupIndex:
    """Deduplication index for the Parquet documents at ``source``, persisted under ``store``.

    ``source`` is a file or an append-only folder. Texts are compared after
    :func:`normalise_whitespace`, so null and empty texts are equal. Results do not depend on
    file arrival order or batching.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        store: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = source
        self.store = store
        self.digest = digest
        self.collisions = Table(spark, f"{store}/collisions", COLLISIONS_SCHEMA)

    def catch_up(self) -> None:
        """Index the files added since the last call. Safe to retry after a failure."""
        docs_stream = read_parquet_stream(
            self.spark,
            self.source,
            DOCUMENTS_SCHEMA,
            maxFilesPerTrigger=FILES_PER_BATCH,
        )
        occurrences = docs_stream.select(
            "doc_id",
            self.digest(normalise_whitespace("text")).alias("digest"),
            _locator(docs_stream),
            unix_micros(current_timestamp()).alias("logged_at"),
        )
        log_path = f"{self.store}/sightings"
        self._drain(
            occurrences.writeStream.format("parquet").option("path", log_path),
            "reading",
        )

        entries = (
            read_parquet_stream(self.spark, log_path, OCCURRENCES_SCHEMA)
            .groupBy("digest")
            .agg(
                *_group_aggregates(),
                F.min(struct("logged_at", "locator"))["locator"].alias("witness"),
                F.max("logged_at").alias("last_logged_at"),
            )
        )
        writer = entries.writeStream.outputMode("update")
        with session_settings(self.spark, STATE_STORE_CONF):
            self._drain(
                writer.foreachBatch(lambda rows, _: self._check_hits(rows)), "register"
            )

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each indexed row.

        These are followed by ``digest`` and ``locator``. The row with the smallest id in each
        duplicate group is kept, with null ids ranked last. Of repeated rows, exactly one is kept.
        """
        occurrences = self._sightings()
        if occurrences.isEmpty():
            return _build_dedup_decisions(
                occurrences,
                occurrences.groupBy("digest").agg(*_group_aggregates()),
                "digest",
            )
        collisions = self.collisions.read()
        if collisions.isEmpty():
            return _build_dedup_decisions(occurrences, self._entries(), "digest")
        # Split colliding digests by content. Content matching the first occurrence is left null.
        colliding = (
            occurrences.join(collisions, "digest", "left_semi")
            .join(collisions.drop("digest"), "locator", "left")
            .withColumn("variant", struct("digest", "content"))
        )
        variants = colliding.groupBy("variant").agg(*_group_aggregates())
        non_colliding = occurrences.join(collisions, "digest", "left_anti")
        digest_decisions = _build_dedup_decisions(
            non_colliding, self._entries(), "digest"
        )
        return digest_decisions.unionByName(
            _build_dedup_decisions(colliding, variants, "variant")
        )

    @scratch_scope()
    def _check_hits(self, updates: DataFrame) -> None:
        """Record hash collisions: new rows whose content differs from their digest's first row."""
        updated_entries = stored(updates)
        checked_until = self.collisions.progress() or 0
        max_logged_at = updated_entries.agg(F.max("last_logged_at")).first()[0] or 0
        if max_logged_at <= checked_until:
            return
        shared_digests = updated_entries.filter("group_size > 1").select(
            "digest", "witness", "group_size"
        )
        new_occurrences = self._sightings().filter(
            col("logged_at").between(checked_until + 1, max_logged_at)
        )
        matches = skew_aware_lookup_join(
            new_occurrences,
            shared_digests,
            "digest",
            uses="group_size",
            spread_by="locator",
        )
        locators = stored(
            matches.filter("locator != witness")
            .selectExpr("digest", "locator", "false AS is_witness")
            .unionByName(
                shared_digests.selectExpr(
                    "digest", "witness AS locator", "true AS is_witness"
                )
            )
        )
        fetched = self._fetch(locators)
        # Grouping compares the full content and collapses true duplicates before the shuffle.
        contents = fetched.groupBy("digest", "content").agg(
            F.max("is_witness").alias("matches")
        )
        mismatches = stored(contents.filter("NOT matches"))
        collisions = self.collisions.read()
        if not mismatches.isEmpty():
            new_collisions = fetched.join(
                mismatches, ["digest", "content"], "left_semi"
            )
            collisions = collisions.unionByName(
                new_collisions.select(*collisions.columns)
            )
        self.collisions.replace(collisions, progress=max_logged_at)

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Add the ``content`` at each locator, pruning the scan if few files are referenced."""
        docs = self.spark.read.schema(DOCUMENTS_SCHEMA).parquet(
            self.source, recursiveFileLookup=True
        )
        files = locators.select("locator.file").distinct().take(MOST_NAMED_FILES + 1)
        if len(files) <= MOST_NAMED_FILES:
            docs = docs.filter(
                col("_metadata.file_path").isin([row.file for row in files])
            )
        matched_docs = docs.select(_locator(docs), "text").join(
            _broadcast_if_small(locators), "locator"
        )
        return matched_docs.select(
            *locators.columns, normalise_whitespace("text").alias("content")
        )

    def _sightings(self) -> DataFrame:
        return self.spark.read.schema(OCCURRENCES_SCHEMA).parquet(
            f"{self.store}/sightings"
        )

    def _entries(self) -> DataFrame:
        """Read the state store. Spark names fields after their aggregates, hence the cast."""
        with session_settings(self.spark, STATE_STORE_CONF):
            state = self.spark.read.format("statestore").load(f"{self.store}/register")
            entries = state.select(
                "key.digest", col("value").cast(ENTRY_SCHEMA).alias("entry")
            )
            return stored(entries.select("digest", "entry.keeper", "entry.group_size"))

    def _drain(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option("checkpointLocation", f"{self.store}/{name}")
        writer.trigger(availableNow=True).start().awaitTermination()


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Build a new index of the documents at ``source`` and return :meth:`DedupIndex.decisions`."""
    index = DedupIndex(spark, source, create_scratch_folder(spark))
    index.catch_up()
    return index.decisions()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per group of equal texts, with all columns. Empty input gives empty output.

    Rows need a locator, so any input other than a plain Parquet scan is first materialized in
    the shared checkpoint folder.
    """
    if _get_parquet_path(docs) is None:
        docs = stored(docs)
    spark = docs.sparkSession
    source = _get_parquet_path(docs)
    duplicates = materialize_with_cleanup(
        spark,
        lambda: find_exact_duplicates(spark, source)
        .filter("NOT kept")
        .select("locator"),
    )
    keyed_docs = docs.select(struct("*").alias("record"), _locator(docs))
    return keyed_docs.join(
        _broadcast_if_small(duplicates), "locator", "left_anti"
    ).select("record.*")


def _get_parquet_path(rows: DataFrame) -> str | None:
    """Return the path if ``rows`` is a plain scan of one unpartitioned Parquet table, else None."""
    plan = rows._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    paths = plan.relation().location().rootPaths()
    is_single_unpartitioned = (
        paths.size() == 1 and plan.relation().partitionSchema().isEmpty()
    )
    return (
        paths.head().toString()
        if is_single_unpartitioned and plan.relation().options().size() <= 1
        else None
    )


def _locator(scan: DataFrame) -> Column:
    metadata = scan.metadataColumn("_metadata")
    return struct(
        metadata.file_path.alias("file"), metadata.row_index.alias("row")
    ).alias("locator")


def _group_aggregates() -> tuple[Column, Column]:
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "locator")
    return F.min(sort_key).alias("keeper"), count("*").alias("group_size")


def _build_dedup_decisions(
    occurrences: DataFrame, groups: DataFrame, key: str
) -> DataFrame:
    return skew_aware_lookup_join(
        occurrences, groups, key, uses="group_size", spread_by="locator"
    ).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("keeper.locator") == col("locator")).alias("kept"),
        "digest",
        "locator",
    )


def _broadcast_if_small(locators: DataFrame) -> DataFrame:
    """Count the materialized locators and broadcast them if small, to avoid shuffling texts."""
    return (
        broadcast(locators) if locators.count() <= MOST_BROADCAST_LOCATORS else locators
    )
