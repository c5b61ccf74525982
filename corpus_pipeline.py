"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, secret redaction and tokenization.

Each stage takes the Spark session, the previous stage's output, and the data directory containing ``documents``,
``labels`` and ``benchmark``. All stages except the last preserve the input columns. Null text is treated as empty and
stays null, ids may be null or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.llm.batches import sanitize_text
from slicewise.llm.bpe import default_tokenizer
from slicewise.llm.credentials import redact_secrets
from slicewise.llm.decontamination import drop_contaminated
from slicewise.llm.labelled import training_labels
from slicewise.llm.simhash import drop_near_duplicates
from slicewise.llm.toxicity import drop_toxic, fit_toxicity_model
from slicewise.operators.partitions import repartition_small_files
from slicewise.session import build_session
from slicewise.sources import storage
from slicewise.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents with a toxic probability above 0.5."""
    return drop_toxic(
        docs,
        fit_toxicity_model(
            read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id per cluster. Also covers duplicate rows and empty texts."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, keeping all rows and updating ``n_chars`` where the text changed."""
    nested_df = docs.select("text", F.struct("*").alias("row"))
    n_chars = F.when(F.col("text") != F.col("row.text"), F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    masked_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        masked_row = masked_row.withField("n_chars", n_chars)
    return redact_secrets(nested_df).withColumn("row", masked_row).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode back to the text).

    Null text produces no tokens. Existing columns with these names are overwritten.
    """
    encoded = F.col("token_ids")
    token_columns = {name: encoded[name] for name in ("token_ids", "n_tokens")}
    token_columns["round_trips"] = encoded["decoded"] == sanitize_text("text")
    return docs.withColumn(
        "token_ids", default_tokenizer(spark).round_trip("text")
    ).withColumns(token_columns)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet.

    Pass the ``output_dir`` of an interrupted run to resume after the last completed stage.
    """
    output_dir = output_dir or storage.new_workspace_path(spark, "corpus")
    storage.register_output_config(
        spark, output_dir, {"data_dir": sf_dir, "stages": [name for name, _ in STAGES]}
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        if not storage.exists(spark, path):
            storage.write_table(
                stage(spark, repartition_small_files(docs), sf_dir), path
            )
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir).agg(
        F.count("*"), F.sum("n_tokens")
    ).show()
