"""Queries that run the operators on a corpus folder with their production settings.

The folder contains ``documents.parquet``, ``labels.parquet`` and ``conversations.parquet``.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, octet_length, size

from railclock.llm import fingerprints, mixing, packing, sharding, token_counts
from railclock.llm.attention import AttentionModel
from railclock.llm.chat import format_conversations
from railclock.llm.columns import null_to_empty
from railclock.llm.exact_dedup import find_exact_duplicates
from railclock.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from railclock.llm.line_dedup import dedup_lines
from railclock.llm.quality import fit_quality_model, quality_score
from railclock.llm.segments import resolve_tokenizer_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_PASSES = 2

STRICT_SIMILARITY = SimilarityConfig(shingle_words=4, threshold=Fraction(85, 100))

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

NUM_FOLDS = 5
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and estimated distinct shingle count."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", fingerprints.sketch("text").alias("sketch")).select(
        "doc_id",
        fingerprints.sketch_to_hex(col("sketch")).alias("fingerprint"),
        fingerprints.distinct_shingles(col("sketch")).alias("distinct_shingles"),
    )


def source_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merge document sketches into a fingerprint and distinct shingle estimate per source."""
    docs = read_table(spark, folder, "documents")
    sketches = docs.select("source", fingerprints.sketch("text").alias("sketch"))
    return fingerprints.merge_sketches_by_key(sketches, ["source"]).select(
        "source",
        fingerprints.sketch_to_hex(col("sketch")).alias("fingerprint"),
        fingerprints.distinct_shingles(col("sketch")).alias("distinct_shingles"),
    )


def plan_source_mix(sizes: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus in up to two passes, with round-robin weights 3, 1, 2."""
    weights = mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS)
    return mixing.plan_mixes(sizes, weights, [MIX_BUDGET], MAX_PASSES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    sizes = mixing.compute_word_counts(read_table(spark, folder, "documents"))
    copy_counts = mixing.compute_copy_counts(sizes, plan_source_mix(sizes), MIX_BUDGET)
    sampled_words = (col("record.size") * col("copies")).alias("taken")
    return copy_counts.select(
        "record.doc_id",
        "record.size",
        "source_size",
        "target",
        sampled_words,
        "record.source",
        "copies",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    deduplicated = dedup_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed", size("removed_lines").cast("long"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 on 4-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), STRICT_SIMILARITY
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation's canonical JSON and validation errors. No tools are declared."""
    return format_conversations(read_table(spark, folder, "conversations"), tools={})


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and how many characters fit within the token limit."""
    docs = read_table(spark, folder, "documents")
    prefix_counts = col("prefix_tokens")
    doc_counts = token_counts.prefix_token_counts(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return doc_counts.select(
        "doc_id",
        "n_bytes",
        token_counts.total_tokens(prefix_counts).alias("n_tokens"),
        (token_counts.total_tokens(prefix_counts) > TOKEN_LIMIT).alias("over_limit"),
        token_counts.longest_prefix_within(prefix_counts, TOKEN_LIMIT).alias(
            "chars_within_limit"
        ),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, plus its assignment if one more shard were added."""
    content = null_to_empty("text").cast("binary")
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = sharding.rendezvous_shard(
        col("doc_id"), sharding.uniform_shard_weights(NUM_SHARDS + 1)
    )
    assigned = sharding.assign_shards(
        records, sharding.uniform_shard_weights(NUM_SHARDS)
    )
    return assigned.withColumn("grown_shard", shard_after_resize)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks of token ids that fit in a training sequence."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return packing.tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into training sequences, returning their positions and checksums."""
    chunks = tokenize_into_chunks(read_table(spark, folder, "documents"), tokenizer_dir)
    checksummed = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    duplicate_groups = find_exact_duplicates(spark, f"{folder}/documents.parquet")
    digest = lower(F.hex("digest")).alias("text_sha256")
    return duplicate_groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout, whose labels are never used for training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def fit_corpus_quality(spark: SparkSession, folder: str) -> AttentionModel:
    """Fit the corpus quality model on the labels outside the holdout set."""
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, folder, "documents"), train_labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    score = quality_score(fit_corpus_quality(spark, folder)).alias("score")
    docs = read_table(spark, folder, "documents")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )
