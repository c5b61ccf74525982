"""Small test tables sampled from edge-case values. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from slicewise.sources.schemas import MEASUREMENT_COLUMNS

BASE_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

_PARAMS_TYPE = pa.struct(
    {"max_depth": pa.int32()}
    | dict.fromkeys(
        ("eta", "subsample", "colsample_bytree", "reg_lambda"), pa.float64()
    )
)
_INT32_COLUMNS = "vendorid tick_id latency_ms trial_id best_iteration fold_id model_version y rank_no pair_no".split()
_COLUMN_TYPES = dict.fromkeys(_INT32_COLUMNS, pa.int32()) | {
    "ehail_fee": pa.string(),
    "level_id": pa.int16(),
    "spend_usd": pa.float32(),
    "embedding": pa.list_(pa.float32()),
}


def _add_duplicates(draw: Random, rows: Iterator[dict]) -> list[dict]:
    """Duplicate some rows, and add skew by repeating one until it makes up a third of the table."""
    distinct = list(rows)
    return (
        distinct
        + draw.choices(distinct, k=len(distinct) // 5)
        + [draw.choice(distinct)] * (len(distinct) * 3 // 5)
    )


def _taxi_trips(draw: Random) -> Iterator[dict]:
    def sample_amount(*typical_values: float) -> float | None:
        return draw.choice(
            [*typical_values * 4, None, nan, -0.0, -2.5, 200.0, 200.5, 1e6]
        )

    def sample_distance() -> float | None:
        return draw.choice(
            [sample_amount(0.0, round(draw.expovariate(0.3), 2))] * 20 + [inf, -inf]
        )

    rows_per_month = {
        "2020-01": 1400,
        "2020-02": 300,
        "2020-03": 200,
        "2020-04": 40,
        "2020-05": 1,
        "2020-08": 100,
    }
    for trip_index, month in enumerate(
        month for month, n_rows in rows_per_month.items() for _ in range(n_rows)
    ):
        start = datetime.strptime(month, "%Y-%m")
        is_valid_month = month == "2020-03"
        offsets = [
            0,
            -1e-6,
            900,
            899.999999,
            29 * 86_400 - 1,
            7 * 86_400 + 9_000,
            -400 * 86_400,
        ]
        pickup = start + timedelta(
            seconds=draw.choice(offsets + [draw.randrange(28 * 86_400)] * 12)
        )
        duration_s = draw.choice(
            [0, 21_600, 21_600.000001, 90, 600, 1_234.5]
            + ([] if is_valid_month else [-1e-6])
        )
        yield {
            "trip_id": trip_index * 7 - 50,
            "file_month": month,
            "vendorid": draw.choice([1, 2, None, 9 if month == "2020-04" else 2]),
            "lpep_pickup_datetime": (
                pickup if is_valid_month or draw.random() > 0.03 else None
            ),
            "lpep_dropoff_datetime": (
                pickup + timedelta(seconds=duration_s)
                if is_valid_month or draw.random() > 0.03
                else None
            ),
            "store_and_fwd_flag": draw.choice(
                ["N", "N", "Y", None, ""] + (["y", "N "] if month > "2020-01" else [])
            ),
            "ratecodeid": draw.choice([1.0, 1.0, 6.0, 1.5, 99.0, nan, None]),
            "pulocationid": draw.choice(
                [5, 5, None, 999, draw.randrange(40), draw.randrange(2_000)]
            ),
            "dolocationid": (
                None if month == "2020-04" else draw.choice([1, 2, 3, None, -4])
            ),
            "passenger_count": sample_amount(1.0, 1.0, 10.0),
            "trip_distance": 2.0 if is_valid_month else sample_distance(),
            "fare_amount": sample_amount(5.0, draw.randrange(60) / 2),
            "extra": sample_amount(0.0, 0.5),
            "mta_tax": 0.1,
            "tip_amount": (
                draw.randrange(9) / 2
                if is_valid_month
                else sample_amount(0.0, 1.0, round(draw.random() * 9, 2))
            ),
            "tolls_amount": None if month == "2020-02" else sample_amount(0.0),
            "ehail_fee": "none" if month == "2020-08" else None,
            "improvement_surcharge": None if month == "2020-01" else sample_amount(0.3),
            "total_amount": sample_amount(draw.randrange(90) / 2),
            "payment_type": draw.choice([1.0] * 6 + [2.0, 7.0, 0.0, -0.0, nan, None]),
            "trip_type": (
                None if month == "2020-02" else draw.choice([1.0, 2.0, 3.0, None])
            ),
            "congestion_surcharge": sample_amount(0.0, 2.75),
        }


def _taxi_zones(draw: Random) -> Iterator[dict]:
    for zone in range(30):
        borough = draw.choice(["Île", "Marsh", None])
        name = draw.choice(["Docks, Lower", "", None])
        yield {
            "locationid": zone,
            "borough": borough,
            "zone_name": name,
            "service_zone": "outer",
        }


def _zone_maps(draw: Random) -> Iterator[dict]:
    ids = [7, "7", 7.0, 7.5, "n/a", "", None, True, -3]
    features = [
        {"properties": {"locationid": value, "zone": draw.choice(['Café "A" ', None])}}
        for value in ids
    ]
    valid_json = json.dumps(
        {"features": [*features, {"properties": None}, {"geometry": [[0, 1]]}]},
        indent=1,
    )
    json_to_corrupt = json.dumps(
        {
            "features": [
                {"properties": {"locationid": 1, "zone": "Lost", "borough": "Lost"}}
            ]
        }
    )
    contents = [
        valid_json,
        valid_json,
        json_to_corrupt[:-1],
        json_to_corrupt + "]",
        json_to_corrupt.replace("1,", "1 2,"),
        "{}",
        "[]",
        "",
    ]
    for index, content in enumerate(contents):
        yield {"file_name": f"sheet {index}.geojson", "content": content}


def _zone_reports(draw: Random) -> Iterator[dict]:
    replays = {
        1: (range(200), range(4)),
        2: ([-3, 0, 63, 64, 5_000], range(9)),
        3: ([7], [1]),
        4: (range(3), range(5)),
    }
    cells = [
        (replay, tick, zone)
        for replay, (ticks, zones) in replays.items()
        for tick in ticks
        for zone in zones
    ]
    outage_cells = {(1, tick, 3) for tick in range(50, 135)}
    reported_cells = [
        cell
        for cell in cells
        if cell not in outage_cells
        for _ in range(draw.choice([0, 1, 1, 1, 1, 2, 3]))
    ]
    for report_id, (replay, tick, zone) in zip(
        draw.sample(range(10_000), len(reported_cells)), reported_cells
    ):
        yield {
            "report_id": report_id,
            "replay_id": replay,
            "tick_id": tick,
            "zone_id": zone,
            "decision": draw.choice(["NEED", "OK"]),
            "task_latency_s": draw.choice([0.0, 0.5, 3.0, nan, inf, None]),
            "arrival_ms": draw.choice([0, 10, 10, 500, 1_999, 2_000, 2_001, 90_000]),
            "received_at": BASE_TIMESTAMP,
        }


def _game_events(draw: Random) -> Iterator[dict]:
    for event_id in draw.sample(range(-20, 500), 61):
        yield {
            "event_id": event_id,
            "event_ts": BASE_TIMESTAMP
            + timedelta(hours=draw.randrange(-3, 3), microseconds=draw.randrange(2)),
            "player_id": draw.randrange(5),
            "session_id": draw.choice([1, None]),
            "region": draw.choice(
                ["NA", "EU", "eu", "EU ", "", None, f"alone {event_id}"]
            ),
            "platform": draw.choice(["pc", None]),
            "event_type": draw.choice(["purchase", "Purchase", "crash", None]),
            "level_id": draw.choice([3, None]),
            "latency_ms": draw.choice(
                [-1, 0, 60, 61, 120, 121, 240, 241, 2**31 - 1, None]
            ),
            "spend_usd": draw.choice([0.0, 0.1, -4.99, nan, None]),
            "is_test_user": draw.choice([True, False, None]),
            "payload_blob": draw.choice(["", None, "x" * 40, "é\N{GRINNING FACE}"]),
        }


def _trial_reports(draw: Random) -> Iterator[dict]:
    for report_id in draw.sample(range(1_000), 90):
        params = {"max_depth": draw.choice([3, None]), "eta": draw.choice([0.1, None])}
        yield {
            "report_id": report_id,
            "study_id": draw.choice([1, 1, 1, 2, report_id]),
            "trial_id": draw.randrange(12),
            "reported_at": BASE_TIMESTAMP + timedelta(minutes=draw.randrange(4)),
            "score": draw.choice([0.5, 0.75, 0.9, 0.0, -1.0, nan, inf, None]),
            "best_iteration": draw.choice([1, 7, None]),
            "params": pa.scalar(draw.choice([params, None]), _PARAMS_TYPE),
        }


def _fold_curves(draw: Random) -> Iterator[dict]:
    for curve_id in draw.sample(range(1_000), 400):
        steps = range(draw.choice([1, 10, 11, 25, 25]))
        curve = [
            draw.randrange(2, 6) / 8 + draw.choice([0, 0, step / 64]) for step in steps
        ]
        curve = [value * (1 + curve_id % 4) / 4 for value in curve]
        yield {
            "curve_id": curve_id,
            "study_id": draw.choice([1, 1, 1, 2]),
            "trial_id": draw.randrange(70) * 3,
            "fold_id": draw.randrange(2),
            "finished_at": BASE_TIMESTAMP,
            "valid_auc": draw.choice(
                [curve] * 12 + [[], None, [*curve, nan], [None, *curve], [inf]]
            ),
        }


def _tracked_runs(draw: Random) -> Iterator[dict]:
    feature_lists = [
        ["extra", "duration_min"],
        ["Extra", "trip_id", "extra", "Extra"],
        [],
        ["extra", 1],
        [None],
        "extra",
        None,
    ]
    specs = [json.dumps({"feature_cols": names}) for names in feature_lists]
    specs += [
        None,
        "",
        "[]",
        specs[0][:-1],
        specs[0] + "x",
        specs[0].replace('"', "'"),
        f"[{specs[0]}]",
    ]
    param_values = {
        "when": ["2024-02-29", " 2024-03-10 02:30:00", "2024-01-01T23:59:59 "] * 9
        + ["2023-02-29", "2024-1-1", "2024-01-01 24:00:00", "2024-01-01\n"],
        "size": ["1", "-.5", "+3.", "1e400", " 2E-3 "] * 8
        + ["1.2.3", ".", "1e", "nan", "١", "\t1", "0x1", None],
        "Size": ["", None, "7"],
        None: ["1"],
    }
    for run_id in range(300):
        params = [
            {"param_name": name, "param_text": draw.choice(values)}
            for name, values in param_values.items()
        ]
        aliases = draw.sample(
            ["production", "candidate", "previous_production", "Candidate", None],
            draw.randrange(3),
        )
        yield {
            "run_id": run_id,
            "experiment_id": draw.choice([1, 1, 2, run_id]),
            "run_status": draw.choice(["FINISHED"] * 5 + ["FAILED"]),
            "start_time": BASE_TIMESTAMP + timedelta(minutes=draw.randrange(20)),
            "run_step": draw.choice(
                [
                    "train",
                    "retrain",
                    "retrain",
                    "retrain",
                    "monitor",
                    "monitor",
                    "Train",
                    None,
                ]
            ),
            "source_run_id": draw.choice(
                [None, 9_999, draw.randrange(300), draw.randrange(300)]
            ),
            "eval_batch": draw.choice(["a", "b", "c", "d", None]),
            "rmse": draw.choice(
                [0.5, 0.5, 0.99, 1.0, 1.0, 1.1, 0.0, -1.0, nan, inf, None]
            ),
            "champion_rmse": draw.choice([1.0] * 6 + [nan, None]),
            "hard_failure": draw.choice([False] * 5 + [True, None]),
            "model_uri": draw.choice(["", None, f"models:/{run_id}"]),
            "artifacts": draw.choice([None, [], ["model"], [None, "Model"]]),
            "feature_spec": draw.choice(specs),
            "params": draw.choice([params, [*params, None], [], None]),
            "model_name": draw.choice(
                [None, f"model {draw.randrange(25)}", f"model {draw.randrange(25)}"]
            ),
            "model_version": draw.choice([None, 1, 2, 3, 4, 5]),
            "aliases": draw.choice([aliases] * 5 + [None]),
        }


def _lab_samples(draw: Random) -> Iterator[dict]:
    scales = {
        name: 10 ** (index % 5 - 2) for index, name in enumerate(MEASUREMENT_COLUMNS)
    }
    for sample_id in draw.sample(range(-100, 10_000), 300):
        label = draw.randrange(2)
        values = {
            name: round(draw.gauss(label, 1), 1) * scale
            for name, scale in scales.items()
        }
        values |= {
            "x1": draw.choice(
                [draw.gauss(4 * label, 1)] * 12 + [10.0, -10.0, inf, nan, None]
            ),
            "x2": draw.choice([0.0, -0.0, 1.0, 9.999]),
            "x28": 1e6 + draw.randrange(3),
            "x29": 0.1,
            "x30": 0.3,
        }
        if values["x1"] is None:
            values["x29"] = 1e9
        yield {
            "sample_id": sample_id,
            **values,
            "y": draw.choice([label] * 15 + [2, None]),
        }


def _view_embeddings(draw: Random) -> Iterator[dict]:
    pair_keys = [
        (batch, pair)
        for batch, n_pairs in {1: 40, 2: 1, 3: 4}.items()
        for pair in range(n_pairs)
    ]
    views = [
        key
        for key in pair_keys
        for _ in range(2 if key[0] == 2 else draw.choice([1, 2, 2, 2, 3]))
    ]
    for view_id, (batch, pair) in enumerate(views):
        scale = draw.choice([1.0, 1e-30, 1e30])
        vector = [draw.gauss(0, scale) for _ in range(32)]
        invalid_vectors = [
            None,
            [],
            [0.0] * 32,
            vector[1:],
            [nan, *vector[1:]],
            [inf, *vector[1:]],
            [None, *vector[1:]],
        ]
        embedding = (
            vector if batch == 2 else draw.choice([vector] * 25 + invalid_vectors)
        )
        rank = draw.randrange(3)
        yield {
            "view_id": view_id,
            "batch_id": batch,
            "rank_no": rank,
            "pair_no": pair,
            "embedding": embedding,
        }


def _generate_log(draw: Random) -> str:
    world_size = draw.choice([2] * 8 + [0, 3, "two"])
    lines = [
        "batch_size=999",
        "  base_model=other",
        f"  world_size={world_size}",
        "  world_size=2",
    ]
    lines += [
        f"  model={draw.choice(['a', 'a', 'b=c (d)'])}",
        "  batch_size=8",
        "  num_workers=0",
    ]
    for rank in (0, 1, 1):
        lines.append(
            f"  rank {rank}: local_rank=0 device=cuda:0 ({draw.choice(['Q (rev B)', 'R', ''])})"
        )
        lines.append(
            f"  rank {rank}: profiled_steps=2, profiled_images={draw.choice([0, 16, 64, 640])}, "
            f"avg_profiled_step_time={draw.choice([0, 0.25, 0.5]):.4f}s, loss={draw.choice(['nan', '6.5000'])}"
        )
    text = "".join(
        line + draw.choice(["\n", "\r\n"]) for line in lines if draw.random() > 0.05
    )
    return draw.choice([text] * 10 + ["", text[: text.rfind(", loss")], text.rstrip()])


def _generate_trace(draw: Random) -> str:
    names = ["train_step"] * 3 + [
        "stage0_forward",
        "stage1_forward",
        "loss_calculation",
        "gather_embeddings",
        None,
    ]
    names += [
        "send_a",
        "sendb",
        "recv_a",
        "grad_sync_stage0",
        "comm_reduce",
        "commit",
        "Émile",
    ]

    def generate_event() -> dict | None:
        timestamp = draw.choice([draw.randrange(40)] * 12 + [2.5, 8.0, "3", None])
        duration_event = {
            "ph": draw.choice(["X"] * 9 + ["M"]),
            "cat": draw.choice(
                ["user_annotation"] * 4 + ["kernel"] * 3 + ["gpu_user_annotation", None]
            ),
            "name": draw.choice(names),
            "tid": draw.choice([7, "stream 7", -1, 1.5]),
            "ts": timestamp,
            "dur": draw.choice([0, 5, 5, 5, 10, 20, -2, 0.5, None]),
        }
        memory_args = {
            "Bytes": draw.choice([-64, 0, 2**40]),
            "Total Allocated": draw.choice([0, 5, 9, 9, None]),
        }
        memory_event = {
            "ph": "i",
            "name": "[memory]",
            "ts": timestamp,
            "args": memory_args,
        }
        duration_event = {
            key: value for key, value in duration_event.items() if value is not None
        }
        return draw.choice([duration_event] * 12 + [memory_event] * 5 + [None, 4])

    text = json.dumps(
        {"traceEvents": [generate_event() for _ in range(draw.choice([0, 3, 60, 60]))]}
    )
    return draw.choice(
        [text] * 10 + [text[:-2], text + "}", "{}", "", '{"traceEvents": 3}']
    )


def _profiler_files(draw: Random) -> Iterator[dict]:
    trace_names = [f"a_rank{rank}.json" for rank in (0, 0, 1, 1, 12)]
    for file_id in range(330):
        job = draw.randrange(60)
        name = draw.choice(
            ["a_stdout.log"] * 6 + ["astdout.log", "a_rank.json", *trace_names]
        )
        yield {
            "file_id": file_id,
            "sweep_id": min(job % 7, 4),
            "job_id": job,
            "written_at": BASE_TIMESTAMP + timedelta(minutes=draw.randrange(5)),
            "file_name": name,
            "content": (
                _generate_log(draw) if name.endswith(".log") else _generate_trace(draw)
            ),
        }


def _documents(draw: Random) -> Iterator[dict]:
    words = [
        "a",
        "A",
        "I",
        "j",
        "R",
        "s",
        "[x",
        "9",
        "é",
        "İz",
        "\N{KELVIN SIGN}",
        "e\N{COMBINING ACUTE ACCENT}",
    ]
    words += [
        "\N{GRINNING FACE}",
        "\N{HALFWIDTH WHITE CIRCLE}",
        "a\N{ZERO WIDTH SPACE}b",
    ]
    separators = ["\r\n", *filter(str.isspace, map(chr, range(0x3001)))]
    for doc_id in draw.sample(range(-10, 900), 50):
        text = "".join(
            draw.choice(words) + draw.choice(separators)
            for _ in range(draw.randrange(12))
        )
        yield {
            "doc_id": doc_id,
            "text": draw.choice([text] * 6 + [None, "", "".join(separators)]),
        }


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write each table, with rows shuffled, to a Parquet file named after its generator function."""
    draw = Random(seed)
    unique_row_generators = (
        _taxi_trips,
        _taxi_zones,
        _zone_maps,
        _fold_curves,
        _tracked_runs,
        _lab_samples,
        _view_embeddings,
    )
    tables = {
        generator: list(generator(draw))
        for generator in (*unique_row_generators, _profiler_files, _documents)
    }
    tables |= {
        generator: _add_duplicates(draw, generator(draw))
        for generator in (_zone_reports, _game_events, _trial_reports)
    }
    for generator, rows in tables.items():
        draw.shuffle(rows)
        columns = {
            name: pa.array([row[name] for row in rows], _COLUMN_TYPES.get(name))
            for name in rows[0]
        }
        pq.write_table(
            pa.table(columns), output_dir / f"{generator.__name__.lstrip('_')}.parquet"
        )
