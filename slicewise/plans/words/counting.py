"""Word counts. Partial aggregation before the shuffle keeps frequent words from causing data skew."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.functions.numbers import integer_divide
from slicewise.functions.text import alphabet_bucket, is_not_blank, words
from slicewise.operators.joins import differing_rows
from slicewise.operators.ordering import top_n_overall, top_n_per_key, with_row_number
from slicewise.operators.partitions import bounded_task_count, repartition_small_files
from slicewise.session import run_concurrently
from slicewise.sources import storage
from slicewise.sources.text_files import read_lines

TOP_WORDS = 12


def _explode_words(documents: DataFrame) -> DataFrame:
    return documents.select(F.explode(words("text")).alias("word"))


def _collect_by_rank(column: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("rank", column)))[column]


def word_counts(documents: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` in the ``text`` column of a batch or streaming DataFrame."""
    return (
        _explode_words(documents).groupBy("word").agg(F.count("*").alias("occurrences"))
    )


def rank_top_words(counts: DataFrame, how_many: int = TOP_WORDS) -> DataFrame:
    """Rank the most frequent words starting at 1, breaking ties by code point order."""
    return top_n_overall(counts, [-F.col("occurrences"), "word"], how_many, "word_rank")


def summarize_word_buckets(counts: DataFrame, how_many: int = TOP_WORDS) -> DataFrame:
    """Compute the distinct word count, total occurrences and top words per alphabetical bucket."""
    bucketed = storage.checkpoint(counts).withColumn(
        "bucket_no", alphabet_bucket("word")
    )
    bucket_totals = bucketed.groupBy("bucket_no").agg(
        F.count("*").alias("unique_words"), F.sum("occurrences").alias("occurrences")
    )
    top_words = (
        top_n_per_key(
            bucketed, ["bucket_no"], [F.desc("occurrences"), "word"], how_many
        )
        .groupBy("bucket_no")
        .agg(
            _collect_by_rank("word").alias("top_words"),
            _collect_by_rank("occurrences").alias("top_counts"),
        )
    )
    return bucket_totals.join(top_words, "bucket_no")


def _summarize_words(texts: Column, how_many: int) -> Column:
    """Compute ``num_tokens`` and ``top_words`` for a small array of texts, breaking ties by first occurrence."""

    def summarize(chunks: pa.Array) -> pa.Array:
        token_counts, top_words = [], []
        for chunk in chunks:
            counts = Counter()
            for text in chunk.values:
                # ``str.split`` uses exactly the same whitespace characters as ``words``.
                counts.update((text.as_py() or "").split())
            token_counts.append(counts.total())
            top_words.append([word for word, _ in counts.most_common(how_many)])
        columns = [
            pa.array(token_counts, pa.int64()),
            pa.array(top_words, pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(columns, ["num_tokens", "top_words"])

    return F.arrow_udf(summarize, "num_tokens bigint, top_words array<string>")(texts)


def compute_chunk_statistics(
    documents: DataFrame, chunk_size: int = 3, how_many: int = 3
) -> DataFrame:
    """Group non-blank documents into chunks in ``doc_id`` order and compute each chunk's size and top words.

    Ties are broken by first occurrence in the chunk. Only IDs are sorted, and text is shuffled as whole documents
    rather than individual words. Words are counted per chunk and never exploded into rows.
    """
    doc_ids = storage.checkpoint(
        documents.filter(is_not_blank("text")).select("doc_id")
    )
    chunks = with_row_number(doc_ids, [], ["doc_id"]).withColumn(
        "chunk_id", integer_divide(F.col("position") - 1, chunk_size)
    )
    texts = documents.select("doc_id", "text")
    n_tasks = bounded_task_count(texts)
    return (
        texts.repartition(n_tasks, "doc_id")
        .join(chunks.repartition(n_tasks, "doc_id").hint("shuffle_hash"), "doc_id")
        .repartition(n_tasks, "chunk_id")
        .groupBy("chunk_id")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            (F.max("position") - F.col("chunk_id") * chunk_size)
            .cast("int")
            .alias("num_docs"),
            F.sort_array(F.collect_list(F.struct("position", "text")))["text"].alias(
                "texts"
            ),
        )
        .withColumn("summary", _summarize_words(F.col("texts"), how_many))
        .select("chunk_id", "first_doc_id", "num_docs", "summary.*")
    )


def count_words_in_files(
    spark: SparkSession,
    paths: Sequence[str],
    output: str,
    repeat: int = 1,
    how_many: int = TOP_WORDS,
) -> DataFrame:
    """Count words in text files replicated ``repeat`` times; write the counts and a JSON summary to ``output``.

    The summary lists the top words, reports whether the stored counts match a direct count of the source
    files, and lists the first mismatched words.
    """
    if repeat < 1:
        raise ValueError("The repeat count must be at least 1.")
    storage.register_output_config(
        spark, output, {"paths": list(paths), "repeat": repeat, "how_many": how_many}
    )
    lines = read_lines(spark, paths)
    repeated = lines.select("text", F.explode(F.sequence(F.lit(1), F.lit(repeat))))
    counts, expected_counts = run_concurrently(
        spark,
        lambda: storage.write_and_read(word_counts(repeated), f"{output}/counts"),
        lambda: storage.checkpoint(
            _explode_words(lines)
            .groupBy("word")
            .agg((F.count("*") * repeat).alias("occurrences"))
        ),
    )

    def build_summary() -> dict:
        total, top_words, mismatches = run_concurrently(
            spark,
            counts.agg(F.sum("occurrences")).first,
            rank_top_words(counts, how_many).collect,
            differing_rows(counts, expected_counts)
            .select("word")
            .distinct()
            .orderBy("word")
            .limit(how_many)
            .collect,
        )
        return {
            "total_words": total[0],
            "top_words": [(row.word, row.occurrences) for row in top_words],
            "matches_direct_count": not mismatches,
            "wrong_words": [row.word for row in mismatches],
        }

    storage.load_or_compute(spark, f"{output}/summary.json", build_summary)
    return counts


def count_corpus_words(documents: DataFrame) -> DataFrame:
    """Run :func:`word_counts` on a stored table, repartitioning to use all cores if it has few files."""
    return word_counts(repartition_small_files(documents.select("text")))
