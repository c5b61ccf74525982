"""Test the quality and toxicity classifiers on held-out data and against hand-computed values."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slicewise.llm import quality, queries, toxicity
from slicewise.llm.labelled import sample_training_texts
from slicewise.llm.toxicity_features import FEATURES, dense_features
from slicewise.llm.trees import fit_calibrated_trees, isotonic_knots
from slicewise.sources.tables import create_df_from_rows
from tests.helpers import assert_rows_equal, read_arrow_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_words,
)


def _inject_insults(rng: random.Random, words: list[str]) -> list[str]:
    # Synthetic insults: known terms, obfuscated terms, and slang that can only be learned from the labels.
    insults = rng.choice(
        [
            ["you", "idiot"],
            ["you", "m0r0n"],
            rng.sample(["zorp", "quux", "blarg", "fnord"], 2),
        ]
    )
    return words[:5] + insults + words[5:]


def _corrupt_words(rng: random.Random, words: list[str]) -> list[str]:
    return rng.choice(
        [
            [f"{word}###" for word in words],
            [word.upper() for word in words],
            sorted(words[:4] * 9),
        ]
    )


def _make_labelled_documents(
    spark, corrupt_fn, label_col: str, corrupted_label: int, n_rows: int = 500
):
    rng = random.Random(0)
    word_lists = [generate_words(rng, rng.randint(15, 60)) for _ in range(n_rows)]
    docs_df = documents(
        spark,
        [
            " ".join(words if i % 4 else corrupt_fn(rng, words))
            for i, words in enumerate(word_lists)
        ],
    )
    y_true = [1 - corrupted_label if i % 4 else corrupted_label for i in range(n_rows)]
    return (
        docs_df,
        create_df_from_rows(
            spark, enumerate(y_true[:350]), f"doc_id bigint, {label_col} int"
        ),
        np.array(y_true),
    )


@pytest.mark.parametrize(
    ("report", "label", "threshold"),
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, data_dir, report, label, threshold
):
    scored_pdf = report(spark, data_dir).toPandas()
    assert (
        len(scored_pdf) == len(read_arrow_table(data_dir, "documents"))
        and scored_pdf.score.between(0, 1).all()
    )
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    assert (scored_pdf.predicted == (scored_pdf.score >= threshold)).all()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        read_arrow_table(data_dir, "labels").to_pandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() > 0.95


def test_toxicity_model_learns_slang_and_scores_full_text(spark):
    docs_df, labels_df, y_true = _make_labelled_documents(
        spark, _inject_insults, "toxic", 1
    )
    model = toxicity.fit_toxicity_model(docs_df, labels_df)
    scores = np.array(
        [
            row["toxicity_score"]
            for row in collect_sorted_by_id(toxicity.score_toxicity(docs_df, model))
        ]
    )
    assert ((scores >= 0.5) == y_true)[350:].mean() > 0.98
    long_text = " ".join(generate_words(random.Random(1), 300_000))
    clean_rows = [(None, text, "x") for text in [*EDGE_CASE_TEXTS, long_text]]
    toxic_suffix_row = 1, long_text + " you idiot" * 30, "x"
    edge_case_df = create_df_from_rows(
        spark,
        [*clean_rows, toxic_suffix_row],
        "id int, text string, toxicity_score string",
    )
    assert_rows_equal(toxicity.drop_toxic(edge_case_df, model), clean_rows)


def test_quality_model_is_independent_of_partitioning_and_row_order(spark):
    docs_df, labels_df, y_true = _make_labelled_documents(
        spark, _corrupt_words, "quality", 0
    )
    optimizer = quality.Ftrl(rows_per_shard=100)
    model = quality.fit_quality_model(docs_df, labels_df, rule=optimizer)
    shuffled_model = quality.fit_quality_model(
        docs_df.repartition(3), labels_df.orderBy(F.desc("doc_id")), rule=optimizer
    )
    np.testing.assert_allclose(model.weights, shuffled_model.weights, atol=1e-6)
    scores = np.array(
        [
            row["quality_score"]
            for row in collect_sorted_by_id(quality.score_quality(docs_df, model))
        ]
    )
    assert ((scores >= 0.5) == y_true)[350:].all()
    edge_case_df = documents(spark, [*EDGE_CASE_TEXTS, "ba### " * 400_000]).withColumn(
        "quality_score", F.lit("x")
    )
    scores = [
        row["quality_score"]
        for row in collect_sorted_by_id(quality.score_quality(edge_case_df, model))
    ]
    assert (
        scores[:3] == pytest.approx([1 / (1 + np.exp(-model.weights[-1]))] * 3)
        and scores[-1] < 0.3
    )


def test_models_without_labels_return_neutral_scores(spark):
    docs_df = documents(spark, ["you idiot", None])
    labels_df = create_df_from_rows(
        spark, [(0, None, None), (None, 1, 1)], "doc_id bigint, toxic int, quality int"
    )
    toxicity_model = toxicity.fit_toxicity_model(docs_df, labels_df)
    quality_model = quality.fit_quality_model(docs_df, labels_df.limit(0))
    for input_df, expected in ((docs_df, [(0.0, 0.5)] * 2), (docs_df.limit(0), [])):
        scored_df = quality.score_quality(
            toxicity.score_toxicity(input_df, toxicity_model), quality_model
        )
        assert_rows_equal(scored_df.drop("doc_id", "text"), expected)


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs_df = documents(
        spark, ["a copy"] * 5 + [f"text {i}" for i in range(20)]
    ).withColumn("label", F.lit(9))
    labels_df = create_df_from_rows(
        spark, [(i, 0) for i in range(25)] + [(7, 1)], "doc_id bigint, y int"
    )
    expected = [(0, "a copy"), *((int(i == 2), f"text {i}") for i in range(20))]
    assert_rows_equal(
        sample_training_texts(docs_df, labels_df, "y", 100).drop("key"), expected
    )
    assert sample_training_texts(docs_df, labels_df, "y", 6).count() <= 6


def test_ftrl_update_matches_hand_computed_values():
    optimizer = quality.Ftrl(alpha=0.5, beta=1.0, l1=0.2, l2=1.0)
    state = np.zeros((2, 3))
    optimizer.update(state, np.array([0, 2]), np.array([2.0, 0.2]), label=1)
    np.testing.assert_allclose(state, [[-1, 0, -0.1], [1, 0, 0.01]])
    np.testing.assert_allclose(optimizer.weights(*state), [0.8 / 5, 0, 0])
    optimizer.update(state, np.array([0]), np.array([1.0]), label=0)
    gradient = 1 / (1 + np.exp(-0.16))
    assert state[0, 0] == pytest.approx(
        -1 + gradient - (np.hypot(1, gradient) - 1) / 0.5 * 0.16
    )


def test_features_match_hand_computed_values_and_are_batch_independent():
    texts = pa.array(["moron", "YOU are an 1d!ot, zorp!!", ""])
    features = dense_features(
        texts, pa.array(["zorp"]), np.array([[0.5]]), np.zeros(3, int)
    )
    single_word, second_person, empty = (
        {name: x for name, x in zip(FEATURES, row) if x} for row in features
    )
    assert single_word == {"insults_density": 1, "seed_count": 1} and empty == {}
    single_hit_features = "insults_density second_person_rate capitals_rate exclamation_rate obfuscation_rate".split()
    other_features = {
        "log_words": np.log(5),
        "seed_count": 1,
        "word_density": 0.05,
        "word_strongest": 0.5,
    }
    other_features |= {
        "second_person_closeness": 1 / 3,
        "addressed_density": 0.3,
        "punctuation_rate": 0.6,
    }
    assert second_person == pytest.approx(
        dict.fromkeys(single_hit_features, 0.2)
        | other_features
        | {"obfuscated_abuse_count": 1}
    )
    row_indices, *batch_arrays = quality.NGrams().sparse(texts)
    np.testing.assert_array_equal(
        [array[row_indices == 1] for array in batch_arrays],
        quality.NGrams().sparse(texts[1:2])[1:],
    )


def test_isotonic_regression_pools_adjacent_violators():
    knots = isotonic_knots(np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 0, 0, 1, 1]))
    assert knots == [(1, 0), (2, 1 / 3), (3, 1 / 3), (4, 1), (5, 1)]


def test_trees_are_calibrated_and_sql_scores_match_numpy(spark):
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (6000, 3)).round(1)
    true_probs = np.where((features[:, 0] > 0.2) & (features[:, 1] < 0), 0.9, 0.2)
    model, _ = fit_calibrated_trees(
        features[500:], (rng.random(6000) < true_probs).astype(int)[500:]
    )
    features_df = create_df_from_rows(
        spark, enumerate(features[:500].tolist()), "n int, x array<double>"
    )
    assert_rows_equal(
        features_df.select("n", F.expr(model.sql("x"))),
        enumerate(model.probabilities(features[:500]).tolist()),
    )
    assert abs(model.probabilities(features[:500]) - true_probs[:500]).mean() < 0.04
