"""Assemble WARC records into captures.

A capture is a response or revisit record together with its request and metadata records. Crawlers differ in which
record references which in ``WARC-Concurrent-To``, and may write them to different files, so records are joined on
id in both directions. Payloads are excluded until the final join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.operators.joins import broadcast_if_small
from slicewise.sources.storage import materialize

_RESPONSE_RECORD_TYPES = ("response", "revisit")


def _explode_concurrent_ids(records: DataFrame, *record_types: str) -> DataFrame:
    """Explode ``concurrent_to`` into one row per referenced id (``named``) for records of the given types."""
    filtered = records.filter(F.col("record_type").isin(*record_types))
    return filtered.select("record_id", F.explode("concurrent_to").alias("named"))


def _get_related_records(records: DataFrame) -> DataFrame:
    """Return the ``request`` and ``metadata`` records for each ``capture_id``."""
    request_links = _explode_concurrent_ids(records, "request").toDF(
        "record_id", "capture_id"
    )
    response_links = _explode_concurrent_ids(records, *_RESPONSE_RECORD_TYPES).toDF(
        "capture_id", "record_id"
    )
    direct_links = request_links.unionByName(response_links).distinct()
    # A metadata record references either the response itself or a record linked to it.
    metadata_links = _explode_concurrent_ids(records, "metadata").join(
        direct_links.withColumnRenamed("record_id", "named"), "named", "left"
    )
    all_links = direct_links.union(
        metadata_links.select("record_id", F.coalesce("capture_id", "named"))
    ).distinct()

    content = F.struct(
        "record_id", "start_line", "fields", *({"payload"} & set(records.columns))
    )
    related = records.select("record_id", "record_type", content.alias("part"))
    related = related.filter("record_type IN ('request', 'metadata')").dropDuplicates(
        ["record_id"]
    )
    is_request = F.col("record_type") == "request"
    metadata = F.collect_list(F.when(~is_request, F.col("part")))
    return (
        all_links.join(related, "record_id")
        .groupBy("capture_id")
        .agg(
            F.min_by("part", F.when(is_request, F.col("record_id"))).alias("request"),
            F.array_sort(
                metadata,
                lambda a, b: F.when(a.record_id < b.record_id, -1).otherwise(1),
            ).alias("metadata"),
        )
    )


def assemble_captures(records: DataFrame, is_stored: bool = False) -> DataFrame:
    """Return one nested row per response or revisit record.

    Each row has ``capture_id``, ``target_uri``, ``date``, ``response``, ``request`` and an array of ``metadata``
    records. A missing request is null and missing metadata is an empty array. If several requests match, the one
    with the smallest id is used. Duplicate responses are preserved, while requests and metadata are deduplicated.
    Other record types, orphaned requests and metadata, and other columns are dropped.

    The records are read several times, so they are first written to a scratch table unless ``is_stored`` is set.
    """
    records = records if is_stored else materialize(records)
    response_fields = "record_type archive refers_to declared_digest start_line fields payload_bytes payload_sha1 payload"
    response = F.struct(
        *(name for name in response_fields.split() if name in records.columns)
    )
    responses = records.filter(F.col("record_type").isin(*_RESPONSE_RECORD_TYPES))
    captures = responses.select(
        F.col("record_id").alias("capture_id"),
        "target_uri",
        "date",
        response.alias("response"),
    )
    assembled = captures.join(_get_related_records(records), "capture_id", "left")
    return assembled.withColumn("metadata", F.coalesce("metadata", F.array()))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``, the full capture that a revisit refers to. It is null for responses and unmatched revisits.

    Only revisits and the captures they reference are shuffled. Spark splits partitions skewed by a frequently
    referenced original.
    """
    captures = materialize(captures.drop("original"))
    is_revisit = F.isnotnull("response.refers_to")
    original_ids = (
        captures.filter(is_revisit)
        .select(F.col("response.refers_to").alias("capture_id"))
        .distinct()
    )
    originals = captures.join(
        broadcast_if_small(original_ids), "capture_id", "left_semi"
    ).dropDuplicates(["capture_id"])
    nested = originals.select(F.struct(*captures.columns).alias("original"))
    resolved = captures.filter(is_revisit).join(
        nested, F.expr("response.refers_to = original.capture_id"), "left"
    )
    return captures.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)
