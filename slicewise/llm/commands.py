"""CLI commands for corpus processing. Tables are Parquet, and output paths must not already exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicewise.llm import bpe, pii, quality, top_k, toxicity
from slicewise.llm import queries as reports
from slicewise.llm.credentials import redact_secrets
from slicewise.llm.decontamination import drop_contaminated
from slicewise.llm.labelled import MAX_TRAINING_ROWS
from slicewise.llm.licenses import find_licenses
from slicewise.llm.simhash import drop_near_duplicates
from slicewise.llm.warc_captures import assemble_captures
from slicewise.llm.warc_files import DAMAGED, read_records, write_archives
from slicewise.llm.warc_pages import restore_pages
from slicewise.reports import get_public_functions
from slicewise.sources.storage import materialize, write_table, written


def report(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Write the named report, which summarizes one operator's output for a table in the data directory."""
    reports_by_name = get_public_functions(reports)
    if name not in reports_by_name:
        raise ValueError(
            f"There is no report {name!r}. Choose from: {', '.join(reports_by_name)}"
        )
    return written(reports_by_name[name](spark, data_dir), output)


def archive(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Write pages as WARC archives, deduplicating identical payloads."""
    return write_archives(spark.read.parquet(pages), output)


def captures(spark: SparkSession, archives: str, output: str) -> DataFrame:
    """Write one nested row per capture in the WARC archives, and report any corrupt archives."""
    records = materialize(read_records(spark, archives))
    write_table(assemble_captures(records, is_stored=True), output)
    return records.filter(records.record_type == DAMAGED).select(
        "archive", "fields.problem"
    )


def unarchive(spark: SparkSession, archives: str, output: str) -> DataFrame:
    """Write the URL, status and decoded text of every capture in the WARC archives, including revisits."""
    return written(
        restore_pages(assemble_captures(read_records(spark, archives))), output
    )


def train_pii(spark: SparkSession, annotated: str, model: str) -> None:
    """Train a PII model on texts annotated with ground-truth spans, and save it."""
    pii.fit_pii_model(spark.read.parquet(annotated)).save(spark, model)


def redact(
    spark: SparkSession, docs: str, output: str, *, model: str | None = None
) -> DataFrame:
    """Replace credentials and PII with placeholders, using a saved model if given or the default model otherwise."""
    pii_model = (
        pii.PiiModel.load(spark, model) if model else pii.fit_default_model(spark)
    )
    return written(
        pii.redact_personal_data(redact_secrets(spark.read.parquet(docs)), pii_model),
        output,
    )


def licenses(spark: SparkSession, docs: str, output: str) -> DataFrame:
    """Write the license notices found in each document, dropping the text column."""
    return written(find_licenses(spark.read.parquet(docs)).drop("text"), output)


def deduplicate(
    spark: SparkSession, docs: str, output: str, *, max_distance: int = 4
) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return written(
        drop_near_duplicates(spark.read.parquet(docs), max_distance=max_distance),
        output,
    )


def decontaminate(
    spark: SparkSession, docs: str, benchmark: str, output: str, item_texts: list[str]
) -> DataFrame:
    """Drop documents that contain a passage from the given benchmark text columns."""
    tables = map(spark.read.parquet, (docs, benchmark))
    return written(drop_contaminated(*tables, item_texts=item_texts), output)


def train_filters(
    spark: SparkSession,
    docs: str,
    labels: str,
    models: str,
    *,
    rows: int = MAX_TRAINING_ROWS,
) -> None:
    """Train quality and toxicity models on a bounded sample of labelled rows, and save them to a directory."""
    tables = spark.read.parquet(docs), spark.read.parquet(labels)
    quality.fit_quality_model(*tables, max_rows=rows).save(
        spark, f"{models}/quality.json"
    )
    toxicity.fit_toxicity_model(*tables, max_rows=rows).save(
        spark, f"{models}/toxicity.json"
    )


def score(spark: SparkSession, docs: str, models: str, output: str) -> DataFrame:
    """Write each document's quality and toxicity scores using saved models, dropping the text column."""
    scored = quality.score_quality(
        spark.read.parquet(docs),
        quality.QualityModel.load(spark, f"{models}/quality.json"),
    )
    scored = toxicity.score_toxicity(
        scored, toxicity.ToxicityModel.load(spark, f"{models}/toxicity.json")
    )
    return written(scored.drop("text"), output)


def tokenize(spark: SparkSession, docs: str, vocabulary: str, output: str) -> DataFrame:
    """Tokenize documents with a byte-level BPE vocabulary, and write the token ids in place of the text."""
    return written(
        bpe.tokenize(
            spark.read.parquet(docs), bpe.Tokenizer.load(spark, vocabulary)
        ).drop("text"),
        output,
    )


def search(
    spark: SparkSession,
    queries: str,
    rows: str,
    output: str,
    *,
    k: int = 20,
    scale: float = 64,
) -> DataFrame:
    """Write the top-k rows by inner product for each query. Both tables need vec_id and embedding columns."""
    vector = top_k.quantize("embedding", scale)
    tables = (
        spark.read.parquet(path).withColumn("vector", vector)
        for path in (queries, rows)
    )
    return written(
        top_k.top_inner_products(*tables, k, skip_own=queries == rows), output
    )
