"""Word statistics reports on the documents in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicewise.plans.words import counting
from slicewise.sources.tables import read_table


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twelve most frequent words."""
    return counting.rank_top_words(
        counting.count_corpus_words(read_table(spark, data_dir, "documents"))
    )


def word_bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the vocabulary in three alphabetical buckets."""
    return counting.summarize_word_buckets(
        counting.count_corpus_words(read_table(spark, data_dir, "documents"))
    )


def chunk_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word statistics for each chunk of three consecutive documents."""
    return counting.compute_chunk_statistics(read_table(spark, data_dir, "documents"))
