"""PII detection and redaction using gradient-boosted trees over candidate spans.

High-recall patterns generate overlapping candidates. Boosted trees score each one's format and context, and a
calibrated threshold per kind selects those to redact. Values that pass strict validation, such as the Luhn check, are
always selected. The trees compile to SQL, so a corpus is scanned in one pass of built-in functions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.llm.batches import sanitize_text
from slicewise.llm.pii_candidates import KINDS, find_candidates
from slicewise.llm.pii_examples import generate_synthetic_examples
from slicewise.llm.spans import max_preceding_end, let, redacted
from slicewise.llm.trees import BoostingParams, CalibratedTrees, fit_calibrated_trees
from slicewise.sources import storage


@dataclass(frozen=True)
class PiiModel:
    """A candidate classifier and its probability threshold for each PII kind."""

    trees: CalibratedTrees
    thresholds: dict[str, float]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file."""
        storage.write_json(
            spark, path, {"thresholds": self.thresholds, **vars(self.trees)}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PiiModel:
        """Read a saved model."""
        record = storage.read_json(spark, path)
        return cls(CalibratedTrees.from_record(record), record["thresholds"])


def find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the lowest-cost threshold, where a false negative costs as much as ``miss_cost`` false positives.

    Ties are broken by distance to the optimal threshold for perfectly calibrated probabilities.
    """
    bayes_threshold = 1 / (1 + miss_cost)
    unique_probs = np.unique(probabilities)
    thresholds = np.append((unique_probs[:-1] + unique_probs[1:]) / 2, bayes_threshold)
    false_negatives, true_negatives = (
        np.searchsorted(np.sort(probabilities[labels == label]), thresholds)
        for label in (1, 0)
    )
    return float(
        thresholds[
            np.lexsort(
                [
                    abs(thresholds - bayes_threshold),
                    miss_cost * false_negatives - true_negatives,
                ]
            )[0]
        ]
    )


def fit_pii_model(
    annotated: DataFrame,
    max_candidates: int = 50_000,
    miss_cost: float = 2.0,
    boosting: BoostingParams = BoostingParams(depth=4),
) -> PiiModel:
    """Fit a model on rows of ``text`` and ground-truth ``spans``, each with ``kind``, ``start`` and ``end``.

    A candidate is positive if it exactly matches a ground-truth span. The trees are fitted on a deterministic sample of
    at most ``max_candidates`` uncertain candidates. If there are none, the model selects only ``certain`` spans.
    """
    candidates = annotated.select(
        "text", "spans", F.inline_outer(find_candidates(sanitize_text("text")))
    ).filter("NOT certain")
    is_positive = F.expr(
        "exists(spans, given -> (given.kind, given.start, given.end) = (kind, start, end))"
    )
    examples = candidates.select(
        F.xxhash64("text").alias("key"),
        "start",
        "kind",
        "features",
        is_positive.alias("label"),
    )
    sample = examples.orderBy("key", "start", "kind").limit(max_candidates).collect()
    labels = np.array([bool(row.label) for row in sample], int)
    kinds = np.array([row.kind for row in sample], str)
    features = (
        np.array([row.features for row in sample]) if sample else np.empty((0, 1))
    )
    trees, held_out_probs = fit_calibrated_trees(features, labels, boosting)
    return PiiModel(
        trees,
        {
            k: find_best_threshold(
                held_out_probs[kinds == k], labels[kinds == k], miss_cost
            )
            for k in KINDS
        },
    )


def fit_default_model(spark: SparkSession) -> PiiModel:
    """Fit a model on synthetic sentences, for use on corpora without annotations."""
    return fit_pii_model(generate_synthetic_examples(spark))


def _sort_spans(spans: Column, sort_keys: Callable[[Column], list[Column]]) -> Column:
    return F.sort_array(
        F.transform(spans, lambda span: F.struct(*sort_keys(span), span.alias("span")))
    )["span"]


def _drop_nested_spans(spans: Column) -> Column:
    """Drop uncertain spans contained in another span. For identical offsets, keep the highest-probability span."""

    def filter_nested(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: span["certain"] | (span["end_byte"] > max_ends[i]),
        )

    widest_first = _sort_spans(
        spans,
        lambda span: [
            span["start"],
            -span["end"],
            ~span["certain"],
            -span["probability"],
        ],
    )
    return let(
        widest_first,
        lambda sorted_spans: let(
            max_preceding_end(sorted_spans),
            lambda max_ends: filter_nested(sorted_spans, max_ends),
        ),
    )


def find_personal_data(
    docs: DataFrame, model: PiiModel, text_col: str = "text"
) -> DataFrame:
    """Add ``personal_data``, the PII spans detected in each text, sorted by start and then in :data:`KINDS` order.

    Each span has a ``probability`` and a ``certain`` flag, set if it passed strict validation. Certain spans are
    always kept, even if they overlap. Null and empty texts have no spans.
    """

    def get_kind_index(span: Column) -> Column:
        return F.array_position(F.lit(list(KINDS)), span["kind"]).cast("int") - 1

    scoring_sql = f"""transform(personal_data, span -> struct(span.kind AS kind, span.start AS start, span.end AS end,
        span.start_byte AS start_byte, span.end_byte AS end_byte, span.certain AS certain,
        if(span.certain, 1D, {model.trees.sql("span.features")}) AS probability))"""
    thresholds = F.lit([model.thresholds[kind] for kind in KINDS])
    selected = F.filter(
        F.expr(scoring_sql),
        lambda s: s["certain"] | (s["probability"] >= thresholds[get_kind_index(s)]),
    )
    with_candidates = docs.withColumn(
        "personal_data", find_candidates(sanitize_text(text_col))
    )
    sorted_spans = _sort_spans(
        _drop_nested_spans(selected), lambda span: [span["start"], get_kind_index(span)]
    )
    return with_candidates.withColumn("personal_data", sorted_spans)


def redact_personal_data(
    docs: DataFrame, model: PiiModel, text_col: str = "text"
) -> DataFrame:
    """Replace each detected span with its kind, such as ``[EMAIL]``. All rows, columns and other text are preserved."""
    with_spans = find_personal_data(
        docs.select(F.col(text_col).alias("text"), F.struct("*").alias("row")), model
    )
    return with_spans.withColumn(
        "row", F.col("row").withField(text_col, redacted("text", "personal_data"))
    ).select("row.*")
