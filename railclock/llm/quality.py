"""Document quality scoring using attention over passages.

Labels exist only at the document level. The model learns from them both how to encode a passage
and how to weight it, so a short low-quality span can outweigh a long clean text. It is fitted on
a bounded sample and then applied to every passage of every document. A score depends only on the
text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from railclock.frames import create_local_dataframe
from railclock.llm.attention import AttentionModel, fit_attention
from railclock.llm.batches import sizes_to_offsets, slice_text_batches
from railclock.llm.passages import NUM_FEATURES, Bags, build_passage_bags

MAX_TRAINING_DOCUMENTS = 10_000
MAX_TRAINING_PASSAGES = 100_000

# Much higher precision would expose floating-point error in matrix products, which varies by batch.
SCORE_DECIMALS = 9


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
) -> AttentionModel:
    """Fit a model on ``labels``, which maps some ``doc_id`` values to a ``quality`` of 0 or 1.

    The training sample is the labelled documents with the smallest id hashes, limited to
    ``max_documents`` documents and ``max_passages`` total passages. Documents are never truncated.

    Rows without an id or a label are ignored. Duplicate labels are averaged, and a duplicate
    document counts once. If either class is missing, as with empty input, the model is constant.
    """
    id_hash = xxhash64(col("doc_id").cast("long"))
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(id_hash)
        .limit(max_documents)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(id_hash.alias("lot"), "label")
        .agg(F.max("text").alias("text"))
        .mapInArrow(
            _extract_features,
            "lot long, label double, passages long, features array<float>",
        )
        .filter(col("passages") <= max_passages)
    )
    cumulative_passages = F.sum("passages").over(Window.orderBy("lot"))
    sample = examples.withColumn("so_far", cumulative_passages).filter(
        col("so_far") <= max_passages
    )
    model = _fit_sample(sample.toArrow().sort_by("lot"))
    pa.default_memory_pool().release_unused()
    return model


def quality_score(model: AttentionModel, text: Column | str = "text") -> Column:
    """Return the predicted probability that a text has label 1. Null is scored as empty text."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        scores = [
            model.forward(build_passage_bags(batch["text"])).score for batch in batches
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]).round(SCORE_DECIMALS))

    return score(text)


def keep_good_documents(
    docs: DataFrame, model: AttentionModel, min_score: float
) -> DataFrame:
    """Return the rows scoring at least ``min_score``, unchanged. Rows are scored independently."""
    return docs.filter(quality_score(model) >= min_score)


def save_model(spark: SparkSession, model: AttentionModel, path: str) -> None:
    """Write a model to a new Parquet directory."""
    rows = [
        (name, list(values.shape), values.ravel().tolist())
        for name, values in model._asdict().items()
    ]
    schema = "name string, shape array<int>, weights array<double>"
    create_local_dataframe(spark, rows, schema).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> AttentionModel:
    """Load a model written by :func:`save_model`."""
    rows = spark.read.parquet(path).collect()
    return AttentionModel(
        **{row.name: np.reshape(row.weights, row.shape) for row in rows}
    )


def _fit_sample(sample: pa.Table) -> AttentionModel:
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    bags = Bags(features, sizes_to_offsets(sample["passages"].to_numpy()))
    return fit_attention(bags, sample["label"].to_numpy())


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        features, starts = build_passage_bags(batch["text"])
        offsets = (starts * NUM_FEATURES).astype(np.int32)
        yield pa.record_batch(
            {
                "lot": batch["lot"],
                "label": batch["label"],
                "passages": np.diff(starts),
                "features": pa.ListArray.from_arrays(offsets, features.ravel()),
            }
        )
