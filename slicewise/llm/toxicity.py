"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

In addition to fixed word lists, Spark mines a lexicon of words and stems that occur almost exclusively in texts
labelled toxic. Training features use out-of-fold lexicon weights to prevent target leakage. Otherwise a text's own
rare words would reveal its label, and the trees would overfit to the lexicon.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.llm.batches import batch_column, build_list_array, sanitize_text
from slicewise.llm.labelled import MAX_TRAINING_ROWS, sample_training_texts
from slicewise.llm.toxicity_features import FEATURES, dense_features, distinct_terms
from slicewise.llm.trees import BoostingParams, CalibratedTrees, fit_calibrated_trees
from slicewise.operators.joins import broadcast_if_small
from slicewise.sources import storage

_N_FOLDS = 10
_MIN_TOXIC_TEXTS = 2
# A term's weight is the toxic rate of the texts containing it, smoothed with this pseudo-count of non-toxic texts.
_LEXICON_SMOOTHING = 4


@dataclass(frozen=True)
class Lexicon:
    """Learned terms. Column ``i`` of ``weights`` is fitted with fold ``i`` held out, and the last on all texts."""

    terms: pa.Array
    weights: np.ndarray

    @classmethod
    def of(cls, weights: dict[str, list[float]]) -> Lexicon:
        """Build a lexicon for vectorized lookups from a mapping of terms to weights."""
        return cls(
            pa.array(list(weights), pa.string()),
            np.array(list(weights.values())).reshape(-1, _N_FOLDS + 1),
        )

    def _describe(self, rows: pa.StructArray) -> pa.Array:
        texts, folds = rows.flatten()
        features = dense_features(texts, self.terms, self.weights, folds.to_numpy())
        return build_list_array(
            features.ravel(), np.arange(len(rows) + 1) * len(FEATURES)
        )

    def features(self, text: Column, holdout_fold: Column | int = _N_FOLDS) -> Column:
        """Return the dense features of a text as an array column."""
        return batch_column(
            self._describe, F.struct(text, F.lit(holdout_fold)), "array<double>"
        )


def _mine_lexicon(texts: DataFrame, max_terms: int) -> Lexicon:
    """Find the terms whose toxic rate is at least halfway between the base rate and 1."""
    min_toxic_rate = (1 + (texts.agg(F.avg("label")).first()[0] or 0)) / 2
    with_terms = texts.select(
        "label",
        "fold",
        batch_column(distinct_terms, F.col("text"), "array<string>").alias("terms"),
    )
    occurrences = with_terms.select("label", "fold", F.explode("terms").alias("term"))
    candidates = (
        occurrences.filter("label = 1")
        .groupBy("term")
        .count()
        .filter(F.col("count") >= _MIN_TOXIC_TEXTS)
    )

    def compute_weight(holdout_fold: int) -> Column:
        is_train = F.col("fold") != holdout_fold
        n_toxic = F.count_if(is_train & (F.col("label") == 1))
        n_texts = F.count_if(is_train)
        is_predictive = (n_toxic >= _MIN_TOXIC_TEXTS) & (
            n_toxic >= min_toxic_rate * n_texts
        )
        return F.when(
            is_predictive, n_toxic / (n_texts + _LEXICON_SMOOTHING)
        ).otherwise(0.0)

    term_weights = (
        occurrences.join(
            broadcast_if_small(candidates.select("term")), "term", "left_semi"
        )
        .groupBy("term")
        .agg(F.array(*map(compute_weight, range(_N_FOLDS + 1))).alias("weights"))
        .filter("array_max(weights) > 0")
        .orderBy(F.desc(F.array_max("weights")), "term")
        .limit(max_terms)
        .collect()
    )
    return Lexicon.of(dict(term_weights))


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon for feature extraction and calibrated trees for scoring."""

    lexicon: Lexicon
    trees: CalibratedTrees

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        lexicon = dict(zip(self.lexicon.terms.to_pylist(), self.lexicon.weights))
        storage.write_json(spark, path, {"lexicon": lexicon, **vars(self.trees)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a saved model."""
        record = storage.read_json(spark, path)
        return cls(Lexicon.of(record["lexicon"]), CalibratedTrees.from_record(record))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` labelled texts, sampled by :func:`sample_training_texts`.

    The lexicon keeps the top ``max_terms`` terms by weight. If no training text is toxic, all scores are 0.
    """
    sample = sample_training_texts(docs, labels, label, max_rows).withColumn(
        "fold", F.pmod("key", F.lit(_N_FOLDS))
    )
    texts = storage.checkpoint(sample)
    lexicon = _mine_lexicon(texts, max_terms)
    featurized = texts.select(
        "key", "label", lexicon.features(F.col("text"), F.col("fold")).alias("features")
    )
    examples = featurized.orderBy("key", "label").limit(max_rows).toArrow()
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    trees, _ = fit_calibrated_trees(features, examples["label"].to_numpy(), boosting)
    return ToxicityModel(lexicon, trees)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``toxicity_score``, the calibrated probability that the whole text is toxic. Null is scored as empty text."""
    featurized = docs.withColumn(
        "toxicity_score", model.lexicon.features(sanitize_text(text))
    )
    return featurized.withColumn(
        "toxicity_score", F.expr(model.trees.sql("toxicity_score"))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose toxicity score is below ``threshold``, preserving all columns."""
    rows = docs.select(F.col(text).alias("text"), F.struct("*").alias("row"))
    return (
        score_toxicity(rows, model)
        .filter(F.col("toxicity_score") < threshold)
        .select("row.*")
    )
