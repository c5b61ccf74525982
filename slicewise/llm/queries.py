"""Report queries that run each corpus operator on its full input table.

Large results, such as spans and token ids, are summarized as counts and digests, which are easy to compare between
runs and with other tools.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.llm import credentials, pii, quality, simhash, top_k, toxicity
from slicewise.llm.batches import with_struct_fields
from slicewise.llm.bpe import default_tokenizer
from slicewise.llm.decontamination import find_benchmark_passages
from slicewise.llm.labelled import is_held_out, training_labels
from slicewise.llm.licenses import find_licenses
from slicewise.llm.warc_captures import assemble_captures, resolve_revisits
from slicewise.llm.warc_files import PAGE_ID_FIELD, read_records, write_archives
from slicewise.operators.partitions import repartition_small_files
from slicewise.sources.storage import new_workspace_path
from slicewise.sources.tables import read_table


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_files(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _array_size(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _digest(values: Column) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def _build_span_report(
    df: DataFrame, spans_col: str, base_flag_field: str, kinds: list[str]
) -> DataFrame:
    """Return counts and a digest of the rule-based spans of the given ``kinds``, plus a list of all spans."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    def count_kind(kind: str) -> Column:
        return _array_size(
            F.filter(base_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    base_spans = F.filter(
        spans_col, lambda span: span[base_flag_field] & span["kind"].isin(kinds)
    )
    formatted_spans = F.array_join(format_spans(F.col(spans_col)), ",").alias("spans")
    return df.select(
        "doc_id",
        *map(count_kind, kinds),
        _digest(format_spans(base_spans)).alias("base_sha256"),
        formatted_spans,
    )


def _select_predictions(scored: DataFrame, score: str, threshold: float) -> DataFrame:
    predicted = (F.col(score) >= threshold).cast("int")
    return scored.select("doc_id", is_held_out(), score, predicted).toDF(
        "doc_id", "held_out", "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's emails, IP addresses, card and phone numbers, and any other PII the classifier detects."""
    with_spans = pii.find_personal_data(
        _read_documents(spark, data_dir), pii.fit_default_model(spark)
    )
    return _build_span_report(
        with_spans, "personal_data", "certain", ["email", "ip", "card", "phone"]
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and summarize each reassembled capture."""

    def get_page_id(metadata_col: str) -> Column:
        return F.get(metadata_col, 0)["fields"][PAGE_ID_FIELD].cast("bigint")

    archive_dir = new_workspace_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(
        assemble_captures(read_records(spark, archive_dir, with_payload=False))
    ).select(
        get_page_id("metadata").alias("page_id"),
        F.coalesce("original.response.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        F.coalesce("original.response.payload_sha1", "response.payload_sha1").alias(
            "payload_digest"
        ),
        "response.record_type",
        get_page_id("original.metadata").alias("refers_to"),
        "target_uri",
        F.col("request.start_line").alias("request_line"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum id in its connected component of near duplicates."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap with the benchmark, and which items they match."""
    with_passages = find_benchmark_passages(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return with_passages.select(
        "doc_id",
        "n_words",
        F.aggregate(
            "passages.n_words", F.lit(0).cast("bigint"), lambda acc, n: acc + n
        ).alias("n_hit"),
        _array_size(F.col("item_ids")).alias("n_items"),
        _digest(F.col("item_ids")).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again."""
    return with_struct_fields(
        _read_documents(spark, data_dir), default_tokenizer(spark).round_trip("text")
    ).select(
        "doc_id",
        "n_tokens",
        _digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret assignments, access keys, long hex strings and groups of related weak matches."""
    with_spans = credentials.find_secrets(_read_documents(spark, data_dir))
    return _build_span_report(
        with_spans, "secrets", "strong", ["assign", "access", "hex"]
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence marker positions, detected licences and best match score."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    markers = F.filter("licenses", lambda match: match["is_marker"])
    return find_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size(markers).alias("n_base"),
        F.array_min(markers["first_word"]).alias("first_word"),
        F.array_max(markers["first_word"]).alias("last_word"),
        format_labels(markers).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the training split and score every document; 0.3 or more counts as high quality."""
    docs = _read_documents(spark, data_dir)
    model = quality.fit_quality_model(docs, training_labels(spark, data_dir))
    return _select_predictions(quality.score_quality(docs, model), "quality_score", 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document; 0.5 or more counts as toxic."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(docs, training_labels(spark, data_dir))
    return _select_predictions(
        toxicity.score_toxicity(docs, model), "toxicity_score", 0.5
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding, quantized to steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", top_k.quantize("embedding", 64)
    )
    return top_k.top_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )
