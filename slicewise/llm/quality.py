"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Features come from both words and word shapes such as ``Aa,`` or ``9%``, with a special shape for a word that repeats
the previous one. Shapes let the model recognise low-quality text even when its words were not seen in training.

Each shard of the training data is trained independently, and after every pass Spark averages the shards' optimizer
states by feature. The model has a fixed size, and scoring is a single sparse dot product.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from slicewise.llm.batches import (
    batch_column,
    group_values_by_row,
    offsets_to_parent_indices,
    build_struct_array,
    sanitize_text,
)
from slicewise.llm.labelled import MAX_TRAINING_ROWS, sample_training_texts
from slicewise.llm.words import WHITESPACE_SPLIT_TABLE, Words
from slicewise.sources import storage

_BYTE_CLASSES = (
    (rb"\s", b" "),
    (rb"[a-z\x80-\xff]", b"a"),
    (rb"[A-Z]", b"A"),
    (rb"[0-9]", b"9"),
)
_BYTE_SHAPE_TABLE = b"".join(
    next(
        (shape for pattern, shape in _BYTE_CLASSES if re.match(pattern, bytes([byte]))),
        bytes([byte]),
    )
    for byte in range(256)
)
_REPEATED_WORD = 1
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NGrams:
    """Hashes n-grams of up to ``longest`` words into ``2 ** bits`` features, plus one for the intercept."""

    longest: int = 2
    bits: int = 18

    @property
    def size(self) -> int:
        """The number of features."""
        return (1 << self.bits) + 1

    def sparse(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return COO arrays (row, feature, value), sorted by row. Values are square roots of relative frequencies."""
        words = Words.of(texts, WHITESPACE_SPLIT_TABLE)
        byte_classes = np.frombuffer(
            words.source.tobytes().translate(_BYTE_SHAPE_TABLE), np.uint8
        )
        shapes = byte_classes[
            np.diff(byte_classes, prepend=np.uint8(ord(" "))) != 0
        ].tobytes()
        word_hashes, shape_hashes = (
            np.fromiter(map(xxh3_64_intdigest, joined.split()), np.uint64)
            for joined in (words.joined, shapes)
        )
        row = offsets_to_parent_indices(words.bounds)
        shape_hashes[1:][
            (word_hashes[1:] == word_hashes[:-1]) & (row[1:] == row[:-1])
        ] = _REPEATED_WORD

        flat_indices = [np.arange(len(texts)) * self.size + self.size - 1]
        for seed, tokens in enumerate((word_hashes, shape_hashes)):
            n_gram_hashes = np.full(len(tokens), seed, np.uint64)
            for offset in range(min(self.longest, len(tokens))):
                n_gram_hashes = (
                    n_gram_hashes[: len(tokens) - offset] + tokens[offset:]
                ) * _GOLDEN_RATIO
                flat_index = row[offset:] * self.size + (
                    n_gram_hashes >> 64 - self.bits
                ).view(np.int64)
                flat_indices.append(
                    flat_index[row[offset:] == row[: len(n_gram_hashes)]]
                )
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        row, feature = np.divmod(unique_indices, self.size)
        return (
            row,
            feature,
            np.where(
                feature == self.size - 1,
                1,
                np.sqrt(counts / np.maximum(words.counts, 1)[row]),
            ),
        )


def _logistic(margin: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer. Per-feature state is ``z`` (adjusted gradient sum) and ``n`` (squared gradient sum)."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    n_passes: int = 3
    rows_per_shard: int = 4000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularised cumulative loss, exactly 0 where ``abs(z) <= l1``."""
        return (
            -np.sign(z)
            * np.maximum(abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one training example."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        gradient = (_logistic(weights @ values) - label) * values
        new_n = n + gradient**2
        state[:, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed feature."""

    n_grams: NGrams
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Score texts using sparse dot products."""
        row, feature, value = self.n_grams.sparse(texts)
        return pa.array(
            _logistic(np.bincount(row, self.weights[feature] * value, len(texts)))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file."""
        storage.write_json(
            spark, path, {"n_grams": vars(self.n_grams), "weights": self.weights}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Read a saved model."""
        record = storage.read_json(spark, path)
        return cls(NGrams(**record["n_grams"]), np.array(record["weights"]))


def _vectorize_texts(n_grams: NGrams, texts: pa.Array) -> pa.Array:
    row, feature, value = n_grams.sparse(texts)
    columns = {"features": feature, "values": value.astype(np.float32)}
    return build_struct_array(
        **{
            name: group_values_by_row(column, row, len(texts))
            for name, column in columns.items()
        }
    )


def _train_partition(
    rule: Ftrl, start: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run one training pass over each shard in a partition, and yield the state of the updated features."""
    examples = (example for batch in batches for example in zip(*batch.columns))
    for _, shard in groupby(examples, lambda example: example[0]):
        state = start.copy()
        for _, label, features, values in shard:
            rule.update(
                state,
                features.values.to_numpy(),
                values.values.to_numpy(),
                label.as_py(),
            )
        updated_features = np.flatnonzero((state != start).any(axis=0))
        z, n = state[:, updated_features].astype(np.float32)
        yield pa.record_batch({"feature": updated_features, "z": z, "n": n})


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    n_grams: NGrams = NGrams(),
    rule: Ftrl = Ftrl(),
) -> QualityModel:
    """Fit a model on at most ``max_rows`` labelled texts, sampled by :func:`sample_training_texts`.

    Sharding and row order depend on the texts, not on the input partitioning. Without labels, all scores are 0.5.
    """
    n_shards = max(1, math.ceil(labels.limit(max_rows).count() / rule.rows_per_shard))
    texts = sample_training_texts(docs, labels, label, max_rows).withColumn(
        "shard", F.pmod("key", F.lit(n_shards))
    )
    sorted_texts = texts.repartition(n_shards, "shard").sortWithinPartitions(
        "shard", "key", "label"
    )
    vector = batch_column(
        partial(_vectorize_texts, n_grams),
        F.col("text"),
        "struct<features array<int>, values array<float>>",
    )
    examples = storage.checkpoint(
        sorted_texts.withColumn("vector", vector).select("shard", "label", "vector.*")
    )
    state = np.zeros((2, n_grams.size))
    for _ in range(rule.n_passes):
        shard_states = examples.mapInArrow(
            partial(_train_partition, rule, state), "feature bigint, z float, n float"
        )
        averaged_state = (
            shard_states.groupBy("feature").agg(F.avg("z"), F.avg("n")).toArrow()
        )
        feature, z, n = (column.to_numpy() for column in averaged_state.columns)
        state[:, feature] = z, n
    return QualityModel(n_grams, rule.weights(*state))


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the probability that a text is high quality. Null or empty texts use only the intercept."""
    return docs.withColumn(
        "quality_score",
        batch_column(model.probabilities, sanitize_text(text_col), "double"),
    )
