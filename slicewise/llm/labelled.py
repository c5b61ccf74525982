"""Select labelled training data for text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.functions.randomness import random_uniform
from slicewise.llm.batches import sanitize_text
from slicewise.llm.spans import let
from slicewise.sources.tables import read_table

MAX_TRAINING_ROWS = 20_000
_SHINGLE_WORDS = 5


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether an id is in the deterministic 20% test split. Null ids are never held out."""
    return (F.crc32(F.col(doc_id).cast("string")) % 5).eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table from ``data_dir``, excluding the held-out test split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _smallest_shingle_hash(words: Column) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - _SHINGLE_WORDS + 1, F.lit(1))
    )
    return F.array_min(
        F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, _SHINGLE_WORDS))
        )
    )


def sample_training_texts(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Return ``text``, ``label`` (0 or 1) and a random ``key`` for a deterministic sample of up to ``max_rows`` labels.

    Both tables need a ``doc_id`` column. Null ids and null labels are dropped, and conflicting labels resolve to 1.
    Texts with the same label are deduplicated by MinHash so that frequently copied texts are not overweighted.
    The ``max_rows`` limit makes the sample safe to broadcast.
    """
    doc_labels = labels.select(
        "doc_id", (F.col(label).cast("double") > 0).cast("int").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    # Prefilter on the random sort key, with a wide margin, to limit the rows sent to the final top-k task.
    sort_key = random_uniform("doc_id", seed=0)
    threshold = (2 * max_rows + 100) / max(doc_labels.count(), 1)
    sample = doc_labels.filter(sort_key < threshold).orderBy(sort_key).limit(max_rows)
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .withColumn("text", sanitize_text("text"))
    )
    minhash = let(F.split("text", r"\s+"), _smallest_shingle_hash)
    return texts.groupBy(F.xxhash64(minhash).alias("key"), "label").agg(
        F.max("text").alias("text")
    )
