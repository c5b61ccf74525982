"""CLI commands. Each function's parameters after the Spark session become its command-line arguments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicewise.models.tree import GREATEST_DEPTH, TreeSettings
from slicewise.plans.drift.stability import BINS
from slicewise.plans.profiling import bottlenecks, throughput, traces
from slicewise.plans.profiling.files import read_profiler_files
from slicewise.plans.quality import gates
from slicewise.plans.quality.integrity import run_integrity_checks
from slicewise.plans.replay import closing, demand
from slicewise.plans.replay.runs import run_replay
from slicewise.plans.replay.stress import Stress
from slicewise.plans.samples import cleaning
from slicewise.plans.telemetry.events import profile_partitions
from slicewise.plans.tips import engineered, lifecycle, serving
from slicewise.plans.tips.promotion import PromotionCriteria, PromotionFlow
from slicewise.plans.tips.vulnerabilities import ScanSettings
from slicewise.plans.trips.ingest import ingest_slices, number_records
from slicewise.plans.tuning import studies, svm_grid
from slicewise.plans.words.counting import count_words_in_files
from slicewise.reports import get_available_reports
from slicewise.sources import schemas, storage, synthetic
from slicewise.sources.shards import read_balanced_partitions
from slicewise.sources.slices import union_slices, read_slice
from slicewise.sources.zones import read_zones
from slicewise.streaming.promotion import promote_on_arrival
from slicewise.streaming.slice_monitor import read_slice_stream, monitor_slices
from slicewise.tracking.registry import ModelRegistry
from slicewise.tracking.runs import RunStore


def report(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run a named report on the tables in a data directory, optionally writing it as Parquet."""
    reports = get_available_reports()
    if name not in reports:
        raise ValueError(
            f"There is no report {name!r}. Choose from: {', '.join(reports)}"
        )
    result = reports[name](spark, data_dir)
    return storage.written(result, output) if output else result


def ingest(
    spark: SparkSession, data_dir: str, slices: list[str], *, multi_line: bool = False
) -> DataFrame:
    """Ingest monthly Parquet and CSV slices into the trip table of a new data directory."""
    return ingest_slices(spark, slices, data_dir, multi_line)


def number(spark: SparkSession, output: str, slices: list[str]) -> DataFrame:
    """Union slices into one table and assign each record a unique, deterministic id."""
    return storage.written(number_records(spark, slices), output)


def zones(
    spark: SparkSession,
    output: str,
    *,
    lookup_csv: str | None = None,
    maps: str | None = None,
) -> DataFrame:
    """Write the zone lookup table from a CSV file, falling back to a directory of GeoJSON maps."""
    return storage.written(
        read_zones(spark, lookup_csv, maps, report=f"{output}.unreadable"), output
    )


def check(
    spark: SparkSession,
    batch: str,
    output: str,
    *,
    reference: str | None = None,
    zone_lookup: str | None = None,
) -> DataFrame:
    """Write a slice's integrity checks, metrics and hard gate decision, plus warnings if a reference is given."""
    trips = read_slice(spark, batch).rows
    metrics = run_integrity_checks(
        trips, output, read_zones(spark, zone_lookup) if zone_lookup else None
    )
    storage.write_table(metrics, f"{output}/metrics", "json")
    if reference:
        storage.write_table(
            gates.evaluate_soft_gate(read_slice(spark, reference).rows, trips),
            f"{output}/warnings",
            "json",
        )
    return storage.write_and_read(gates.hard_gate(trips), f"{output}/decision", "json")


def watch(
    spark: SparkSession,
    inbox: str,
    reference: str,
    output: str,
    *,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Run quality gates and drift checks on new trip files in a directory, once or continuously."""
    reference_df = union_slices([read_slice(spark, reference)])
    return monitor_slices(
        read_slice_stream(spark, inbox), reference_df, output, poll_seconds=poll_seconds
    ).read()


def train(
    spark: SparkSession,
    reference: str,
    runs: str,
    *,
    seed: int = 0,
    max_depth: int = TreeSettings.max_depth,
    min_leaf_rows: int = TreeSettings.min_leaf_rows,
    validation_share: float = 0.2,
) -> DataFrame:
    """Check a slice's data quality, then train, validate and save the initial tip model."""
    settings = TreeSettings(max_depth, min_leaf_rows, seed=seed)
    return lifecycle.train_initial_model(
        read_slice(spark, reference), RunStore(spark, runs), settings, validation_share
    )


def monitor(
    spark: SparkSession,
    reference: str,
    current: str,
    runs: str,
    *,
    model: str | None = None,
    bins: int = BINS,
    damage: str | None = None,
) -> DataFrame:
    """Check a new slice for integrity issues and drift, and the latest or given model for performance degradation."""
    slices = read_slice(spark, reference), read_slice(spark, current)
    return lifecycle.monitor(*slices, RunStore(spark, runs), model, bins, damage)


def retrain(
    spark: SparkSession,
    runs: str,
    evaluation: str,
    training: list[str],
    *,
    seed: int = 0,
) -> DataFrame:
    """Train a new tip model on the training slices and compare it with the latest model on the evaluation slice."""
    slices = [read_slice(spark, path) for path in training]
    return lifecycle.retrain(
        slices,
        read_slice(spark, evaluation),
        RunStore(spark, runs),
        TreeSettings(seed=seed),
    )


def promote(
    spark: SparkSession,
    folder: str,
    reference: str,
    batches: list[str],
    *,
    min_improvement: float = PromotionCriteria.min_improvement,
    scan: bool = False,
    rolling_months: int | None = None,
) -> DataFrame:
    """Run batches through the quality gate, evaluation, retraining and promotion; rerun to resume if interrupted."""
    criteria = PromotionCriteria(
        min_improvement=min_improvement, scan=ScanSettings() if scan else None
    )
    flow = PromotionFlow(
        read_slice(spark, reference),
        folder,
        criteria=criteria,
        rolling_months=rolling_months,
    )
    return flow.run([read_slice(spark, path) for path in batches])


def watch_promote(
    spark: SparkSession,
    folder: str,
    reference: str,
    inbox: str,
    *,
    rolling_months: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Run the promotion flow for each new slice in a directory, once or continuously."""
    flow = PromotionFlow(
        read_slice(spark, reference), folder, rolling_months=rolling_months
    )
    return promote_on_arrival(spark, inbox, flow, poll_seconds)


def score(spark: SparkSession, model: str, batch: str, output: str) -> DataFrame:
    """Score a slice's card-paid trips with a saved tip model and write the predictions."""
    return lifecycle.score_batch(read_slice(spark, batch).rows, model, output)


def explain(spark: SparkSession, model: str, batch: str, output: str) -> DataFrame:
    """Write feature contributions for a saved tip model's predictions on a slice."""
    return lifecycle.explain_batch(read_slice(spark, batch).rows, model, output)


def train_engineered(spark: SparkSession, reference: str, model: str) -> DataFrame:
    """Train and save a tip model with its fitted time, zone and log-scale features, and show tips by zone."""
    engineered.train_engineered(read_slice(spark, reference).rows, model)
    return spark.read.parquet(f"{model}/zone_tips")


def score_engineered(
    spark: SparkSession, model: str, batch: str, output: str
) -> DataFrame:
    """Write features and predictions for a slice using the artifacts saved by train-engineered."""
    return engineered.score_engineered(read_slice(spark, batch).rows, model, output)


def list_runs(spark: SparkSession, runs: str) -> DataFrame:
    """List the recorded runs, newest first."""
    return RunStore(spark, runs).table().orderBy("start_time", ascending=False)


def register(
    spark: SparkSession,
    csv: str,
    registry: str,
    *,
    name: str = serving.MODEL_NAME,
    features: list[str] | None = None,
    target: str = "tip_amount",
    seed: int = 0,
    max_depth: int = GREATEST_DEPTH,
) -> DataFrame:
    """Train a tree and a linear regressor from CSV, and register them as production and candidate."""
    stores = ModelRegistry(spark, registry), RunStore(spark, f"{registry}/experiments")
    return serving.train_and_register(
        csv, *stores, name, features or serving.SERVED_FEATURES, target, seed, max_depth
    )


def flip(
    spark: SparkSession, registry: str, skipped_report: str, *, name: str | None = None
) -> DataFrame:
    """Promote the candidate version of one or all models to production, keeping a rollback target."""
    return ModelRegistry(spark, registry).flip(skipped_report, name)


def answer(
    spark: SparkSession,
    registry: str,
    requests: str,
    output: str,
    *,
    name: str = serving.MODEL_NAME,
) -> DataFrame:
    """Score a Parquet table of JSON requests with the production version of a registered model."""
    scorer = serving.Scorer.load(ModelRegistry(spark, registry), name)
    return storage.written(
        scorer.score(spark.read.parquet(requests), f"{output}/unreadable"),
        f"{output}/predictions",
    )


def prepare_replay(
    spark: SparkSession,
    reference: str,
    replay: str,
    output: str,
    *,
    n_zones: int = demand.ACTIVE_ZONES,
    tick_minutes: int = demand.TICK_MINUTES,
) -> DataFrame:
    """Write the replay assets (active zones, baseline and demand per tick) from two consecutive months."""
    months = read_slice(spark, reference), read_slice(spark, replay)
    return demand.prepare_assets(*months, output, n_zones, tick_minutes).zones


def recommend(spark: SparkSession, assets: str) -> DataFrame:
    """Write a NEED or OK decision for each zone and tick of a prepared replay to its assets directory."""
    return storage.write_and_read(
        demand.compute_need_decisions(demand.ReplayAssets.load(spark, assets)),
        f"{assets}/decisions",
    )


def close_ticks(
    spark: SparkSession,
    reports: str,
    output: str,
    *,
    blocking: bool = False,
    completion_fraction: float = closing.ClosePolicy.completion_fraction,
    timeout_ms: int = closing.ClosePolicy.timeout_ms,
    fallback: str = closing.ClosePolicy.fallback,
    stress: bool = False,
) -> DataFrame:
    """Finalize ticks from Parquet zone reports with an early-close or blocking policy, optionally as a stress test."""
    policy = (
        closing.BLOCKING_POLICY
        if blocking
        else closing.ClosePolicy(completion_fraction, timeout_ms, fallback)
    )
    reports_df = spark.read.parquet(reports)
    return run_replay(
        Stress().apply(reports_df) if stress else reports_df, output, policy
    )


def count_words(
    spark: SparkSession,
    output: str,
    files: list[str],
    *,
    repeat: int = 1,
    top: int = 12,
) -> DataFrame:
    """Count words in text files and write the counts with a validated summary."""
    return count_words_in_files(spark, files, output, repeat, top)


def clean(
    spark: SparkSession, samples: str, output: str, *, cutoff: float = cleaning.CUTOFF
) -> DataFrame:
    """Export a Parquet table of samples as CSV, before and after removing incomplete rows and outliers."""
    return cleaning.clean_points(spark.read.parquet(samples), output, cutoff)


def search_svm(spark: SparkSession, csv: str, runs: str, *, seed: int = 0) -> DataFrame:
    """Select a support vector classifier by grid search on the cleaned samples and evaluate it."""
    return svm_grid.run_grid_search(
        csv, RunStore(spark, runs), svm_grid.Grid(seed=seed)
    )


def tune(
    spark: SparkSession,
    samples: str,
    runs: str,
    *,
    trials: int = studies.StudySettings.n_trials,
    trees: int = studies.StudySettings.n_trees,
    bins: int = studies.StudySettings.n_bins,
    time_limit_s: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Tune boosted trees on a Parquet table of labelled measurements using adaptive search with pruning."""
    settings = studies.StudySettings(
        trials, trees, bins, time_limit_s=time_limit_s, seed=seed
    )
    valid_df = cleaning.usable_samples(spark.read.parquet(samples))
    return studies.tuning_study(
        valid_df, schemas.MEASUREMENT_COLUMNS, RunStore(spark, runs), settings
    )


def profile(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Analyse a directory of training logs and traces, write all reports and show each job's throughput."""
    files = storage.checkpoint(read_profiler_files(spark, folder))
    storage.write_table(files.drop("content"), f"{output}/files", "json")
    for analyse in (
        traces.span_shares,
        traces.gpu_overlap,
        traces.stage_balance,
        traces.memory_by_phase,
    ):
        storage.write_table(analyse(files), f"{output}/{analyse.__name__}", "json")
    diagnoses = storage.write_and_read(
        bottlenecks.diagnose_bottlenecks(files), f"{output}/bottlenecks", "json"
    )
    storage.write_table(
        bottlenecks.format_diagnoses(diagnoses), f"{output}/summaries", "json"
    )
    storage.write_table(
        traces.unreadable_traces(files), f"{output}/unreadable_traces", "json"
    )
    return storage.write_and_read(
        throughput.compute_log_throughput(files), f"{output}/throughput", "json"
    )


def profile_blocks(spark: SparkSession, shards: str, n_blocks: int) -> DataFrame:
    """Read a directory of telemetry shards into the given number of partitions; show rows and bytes per partition."""
    return profile_partitions(
        read_balanced_partitions(spark, shards, n_blocks), n_blocks
    )


def generate(
    spark: SparkSession, kind: str, n_rows: int, output: str, *, seed: int = 0
) -> DataFrame:
    """Generate a synthetic Parquet table for trying out the jobs: telemetry, clusters or regression."""
    generators = {
        "telemetry": synthetic.game_events,
        "clusters": synthetic.two_clusters,
        "regression": synthetic.linear_regression,
    }
    if kind not in generators:
        raise ValueError(
            f"The kind must be one of {', '.join(generators)}, not {kind!r}."
        )
    return storage.written(generators[kind](spark, n_rows, seed), output)
