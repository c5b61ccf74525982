"""Test the corpus CLI commands and model persistence."""

from __future__ import annotations

import numpy as np

from slicewise.__main__ import command_parser
from slicewise.llm import commands, pii, quality, toxicity
from slicewise.llm.pii_candidates import KINDS
from slicewise.llm.toxicity_features import FEATURES
from slicewise.llm.trees import CalibratedTrees, Split
from tests.helpers import assert_rows_equal
from tests.llm.corpora import write_documents, write_table


def _run_command(spark, *argv):
    arguments = vars(
        command_parser(commands, "corpus", "").parse_args(list(map(str, argv)))
    )
    return arguments.pop("command")(spark, **arguments)


def test_score_and_redact_commands_use_saved_models(spark, tmp_path):
    trees = CalibratedTrees(
        [0.5, Split(FEATURES.index("word_strongest"), 0.5, -1.0, 1.0)],
        [(-0.5, 0.1), (1.5, 0.9)],
    )
    lexicon = toxicity.Lexicon.of({"zorp": [1.0] * 11})
    weights = np.array([0, 0, 0, 0, np.log(3)])
    toxicity.ToxicityModel(lexicon, trees).save(spark, f"{tmp_path}/toxicity.json")
    quality.QualityModel(quality.NGrams(bits=2), weights).save(
        spark, f"{tmp_path}/quality.json"
    )
    # The insult, token and email address are synthetic test data.
    docs_path = f"{write_documents(tmp_path, ['Zorp!', 'token=madeup123 a@example.org'])}/documents.parquet"
    assert_rows_equal(
        _run_command(spark, "score", docs_path, tmp_path, tmp_path / "scores"),
        [(0, 0.75, 0.9), (1, 0.75, 0.1)],
    )

    pii.PiiModel(trees, dict.fromkeys(KINDS, 0.5)).save(spark, f"{tmp_path}/pii.json")
    redacted_df = _run_command(
        spark,
        "redact",
        docs_path,
        tmp_path / "redacted",
        "--model",
        tmp_path / "pii.json",
    )
    assert_rows_equal(redacted_df, [(0, "Zorp!"), (1, "[SECRET] [EMAIL]")])


def test_archive_commands_round_trip_and_report_corruption(spark, tmp_path):
    write_table(
        tmp_path, "pages", page_id=[1], url=["http://example.org/"], html=["<p>"]
    )
    _run_command(spark, "archive", tmp_path / "pages.parquet", tmp_path / "archives")
    (tmp_path / "archives/broken.warc").write_text("corrupted for the test")
    assert (
        _run_command(
            spark, "captures", tmp_path / "archives", tmp_path / "captures"
        ).count()
        == 1
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/captures").select("response.payload"),
        [(b"<p>",)],
    )
