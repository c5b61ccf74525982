"""Incremental hard quality gate and drift check for monthly trip files that arrive in any order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.plans.drift.report import MONITORED_COLUMNS
from slicewise.plans.drift.stability import (
    BinEdges,
    count_by_bin,
    compute_exact_edges,
    compute_psi_from_counts,
)
from slicewise.plans.quality.gates import ACCEPT, hard_rules, with_verdict
from slicewise.sources.keyed_table import KeyedTable
from slicewise.sources.schemas import MONTH_COL, TRIPS_SCHEMA
from slicewise.sources.storage import checkpoint, register_output_config
from slicewise.streaming.files import arriving_files, run_stream, make_upsert_sink

_DECISIONS_SCHEMA = f"{MONTH_COL} string, n_rows bigint, verdict string, psi_max double, drifted_features int"


def read_slice_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream trip files from a directory, filling null months from the file name ``<prefix>_<month>.parquet``."""
    month_from_filename = F.regexp_extract(
        "_metadata.file_name", r"([^_]*)\.parquet\z", 1
    )
    return arriving_files(spark, input_dir, TRIPS_SCHEMA).withColumn(
        MONTH_COL, F.coalesce(MONTH_COL, month_from_filename)
    )


def _count_feature_bins(trips: DataFrame, edges: BinEdges) -> DataFrame:
    """Count rows per month, feature and bin. Each hard rule is treated as a feature with violations in bin 1."""
    rules = hard_rules()
    flagged = trips.withColumns(
        {rule: is_violated.cast("int") for rule, is_violated in rules.items()}
    )
    return count_by_bin(flagged, {**edges, **dict.fromkeys(rules, (0, 1))}, [MONTH_COL])


def _compute_decisions(bin_counts: DataFrame, reference_counts: DataFrame) -> DataFrame:
    rules = list(hard_rules())
    feature = F.col("feature")
    row_count = F.col("n_rows")
    violation_counts = [
        F.sum(F.when((feature == rule) & (F.col("bin_no") == 1), row_count)).alias(rule)
        for rule in rules
    ]
    total_rows = F.sum(F.when(feature == rules[0], row_count))
    verdicts = with_verdict(
        bin_counts.groupBy(MONTH_COL).agg(total_rows.alias("n_rows"), *violation_counts)
    )
    drift = (
        compute_psi_from_counts(
            reference_counts, bin_counts.filter(~feature.isin(rules))
        )
        .groupBy(MONTH_COL, F.lit(ACCEPT).alias("verdict"))
        .agg(
            F.max("psi").alias("psi_max"),
            F.count_if("drifted").cast("int").alias("drifted_features"),
        )
    )
    decisions = verdicts.join(drift, [MONTH_COL, "verdict"], "left")
    return decisions.select(
        MONTH_COL, "n_rows", "verdict", "psi_max", "drifted_features"
    )


def monitor_slices(
    trips: DataFrame,
    reference: DataFrame,
    output_dir: str,
    columns: Sequence[str] = MONITORED_COLUMNS,
    poll_seconds: float | None = None,
) -> KeyedTable:
    """Upsert one decision record per month of a trip stream; only accepted months get drift metrics.

    The state is about a hundred counters per month, so no file is read twice. The counters depend on the
    bin edges, so restarting with a different reference is rejected.
    """
    edges = compute_exact_edges(reference, columns)
    register_output_config(trips.sparkSession, output_dir, {"edges": edges})
    reference_counts = checkpoint(count_by_bin(reference, edges))
    table = KeyedTable(
        trips.sparkSession, f"{output_dir}/table", [MONTH_COL], _DECISIONS_SCHEMA
    )
    sink = make_upsert_sink(
        table,
        lambda bin_counts: _compute_decisions(checkpoint(bin_counts), reference_counts),
    )
    run_stream(
        _count_feature_bins(trips, edges)
        .writeStream.outputMode("complete")
        .foreachBatch(sink),
        output_dir,
        poll_seconds,
    )
    return table
