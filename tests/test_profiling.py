"""Tests for reports on training logs and profiler traces."""

import json

import pytest

from slicewise.plans.profiling import bottlenecks, queries, sql, throughput, traces
from slicewise.plans.profiling.files import read_profiler_files
from slicewise.sources.tables import create_df_from_rows
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_reports,
    get_physical_plan,
)


@parametrize_reports(
    (queries.parse_run_logs, sql.RANK_SUMMARIES),
    (queries.run_throughput, sql.LOG_THROUGHPUT),
    (queries.tuning_ladder_speedup, sql.TUNING_PROGRESS),
    (queries.best_sweep_config, sql.BEST_OF_SWEEP),
    (queries.device_throughput_comparison, sql.DEVICE_COMPARISON),
    (queries.parse_trace_spans, sql.TIMED_EVENTS),
    (queries.trace_span_shares, sql.SPAN_SHARES),
    (queries.trace_gpu_overlap, sql.GPU_OVERLAP),
    (queries.trace_stage_balance, sql.STAGE_BALANCE),
    (queries.trace_memory_by_phase, sql.MEMORY_BY_PHASE),
)
def test_report_matches_reference_sql(spark, any_dir, report, statement):
    assert_matches_sql(report(spark, any_dir), any_dir, statement)


def test_analyzes_profiler_directory_and_reports_malformed_files(spark, tmp_path):
    # All logs and traces here, both complete and truncated, are synthetic.
    summary = "  rank {}: profiled_steps=2, profiled_images=100, avg_profiled_step_time={}s, loss=nan\r\n"
    step = {
        "ph": "X",
        "cat": "user_annotation",
        "name": "train_step",
        "ts": 0,
        "dur": 9,
    }
    trace = json.dumps({"traceEvents": [step]})
    files = {
        "good_stdout.log": "config\n  world_size=2\n"
        + summary.format(0, 0.1)
        + summary.format(1, 0.25),
        "crashed_stdout.log": "config\n  world_size=2\n" + summary.format(0, 0.1)[:40],
        "cut in the loss_stdout.log": summary.format(0, 0.1).replace("nan\r\n", "6."),
        "empty_stdout.log": "",
        "good_rank0.json": trace,
        "good_rank1.json": trace[:-1],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    files_df = read_profiler_files(spark, str(tmp_path))
    assert files_df.select("job_id").distinct().count() == 4
    rates = throughput.compute_log_throughput(files_df)
    assert_rows_equal(
        rates.select("n_ranks", "images_per_second"), [(2, 400.0), *[(0, None)] * 3]
    )
    logs_without_summary = throughput.find_logs_without_summary(
        files_df, throughput.parse_rank_summaries(files_df)
    )
    assert sorted(row.file_name[:3] for row in logs_without_summary.collect()) == [
        "cra",
        "cut",
        "emp",
    ]
    assert_rows_equal(
        traces.unreadable_traces(files_df).select("file_name"), [("good_rank1.json",)]
    )
    assert_rows_equal(
        traces.span_shares(files_df).drop("file_id"), [("train_step", 0, 1, 9, 1.0)]
    )


def test_gpu_overlap_parses_each_trace_once_without_shuffling(spark, data_dir):
    plan = get_physical_plan(
        traces.gpu_overlap(spark.read.parquet(f"{data_dir}/profiler_files.parquet"))
    )
    validations = plan.count("from_json(ArrayType")
    parses = plan.count("from_json(StructField")
    assert (validations, parses) == (1, 1)
    assert "Exchange" not in plan


def _make_event(name, duration, start=0, category="user_annotation"):
    return {"ph": "X", "cat": category, "name": name, "ts": start, "dur": duration}


def _make_trace(*events, **spans):
    return json.dumps(
        {"traceEvents": [*events, *(_make_event(*span) for span in spans.items())]}
    )


def _make_uploads(spark, *uploads):
    """Build a DataFrame of trace files from (job, rank, content) tuples, assigning file IDs in upload order."""
    rows = [
        (file_id, job, f"job_rank{rank}.json", content)
        for file_id, (job, rank, content) in enumerate(uploads)
    ]
    return create_df_from_rows(
        spark, rows, "file_id bigint, job_id bigint, file_name string, content string"
    )


# These trace corruptions are synthetic.
@pytest.mark.parametrize(
    ("old", "new"),
    [('"', "'"), ("train_", "train\n"), ("]}", "]},0] junk"), ("]}", "]},1")],
)
def test_invalid_upload_is_reported_and_does_not_replace_valid_upload(spark, old, new):
    rank0 = _make_trace(train_step=100, stage0_forward=20, send_features=10)
    rank1 = _make_trace(
        train_step=100,
        stage1_forward=30,
        loss_calculation=10,
        gather_embeddings=4,
        grad_sync_head=50,
    )
    files = _make_uploads(
        spark, (1, 0, rank0), (1, 1, rank1), (1, 0, rank0.replace(old, new))
    )
    assert_rows_equal(traces.unreadable_traces(files).select("file_id"), [(2,)])
    assert traces.extract_timed_events(files).where("file_id = 2").count() == 0
    assert_rows_equal(
        traces.stage_balance(files), [(1, 20.0, 40.0, 2.0, 0.05, 0.02, 0.25)]
    )


def test_gpu_overlap_matches_expected_values(spark):
    kernels = [
        ("mul", 30, 0),
        ("add", 20, 20),
        ("comm_all", 40, 30),
        ("mul", 10, 90),
        ("idle", 0, 500),
    ]
    files = _make_uploads(
        spark,
        (1, 0, _make_trace(*(_make_event(*kernel, "kernel") for kernel in kernels))),
    )
    assert_rows_equal(traces.gpu_overlap(files), [(0, 100, 50, 40, 10, 0.5, 0.8, 0.25)])


def test_memory_by_phase_matches_expected_values(spark):
    deltas = [(0, 5, 5), (10, 7, 12), (19, -2, 10), (20, -4, 6), (100, 1, 7)]
    events = (
        {"name": "[memory]", "ts": ts, "args": {"Bytes": n, "Total Allocated": total}}
        for ts, n, total in deltas
    )
    files = _make_uploads(
        spark,
        (
            1,
            0,
            _make_trace(*events, _make_event("forward", 10, start=10), train_step=100),
        ),
    )
    expected = [
        (0, "train_step", 2, 5, 4, 6),
        (0, "forward", 2, 7, 2, 12),
        (0, "outside", 1, 1, 0, 7),
    ]
    assert_rows_equal(traces.memory_by_phase(files), expected)


def test_bottleneck_diagnosis_matches_expected_values(spark):
    files = _make_uploads(
        spark,
        (1, 0, _make_trace(train_step=100, next_batch=2, forward=8, grad_sync=90)),
        (
            1,
            1,
            _make_trace(
                _make_event("train_step", 100),
                train_step=100,
                next_batch=140,
                backward=40,
                grad_sync=20,
            ),
        ),
        (1, 2, _make_trace(forward=999)),
        (2, 0, _make_trace(train_step=50, stage0_forward=10, send_features=30)),
        (2, 1, _make_trace(train_step=30, stage1_forward=10, recv_features=10)),
        (2, 2, _make_trace(train_step=50, stage0_forward=10, send_features=36)),
        (3, 5, _make_trace(train_step=20, prepare_views=7, loss=7, extra_sync=3)),
        (4, 0, _make_trace(forward=1)),
    )
    expected = [
        (1, 2, 36.0, 14.0, 10.0, 40.0, "waiting", 1),
        (2, 3, 0.0, 10.0, 70 / 3, 2.0, "communication", 0),
        (3, 1, 7.0, 7.0, 3.0, 0.0, "input", 5),
    ]
    assert_rows_equal(bottlenecks.diagnose_bottlenecks(files), expected)


def test_every_traced_job_is_diagnosed_once(spark, data_dir):
    jobs = queries.training_bottleneck_diagnosis(spark, data_dir).toPandas()
    assert len(jobs) == jobs.job_id.nunique() > 0
    assert (jobs.filter(like="_us").idxmax(axis=1) == jobs.bottleneck + "_us").all()
