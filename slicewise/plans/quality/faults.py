"""Inject known faults into slices to verify that checks and alerts detect them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.functions.numbers import number
from slicewise.functions.times import minute_interval
from slicewise.operators.reshape import aggregate_per_column
from slicewise.operators.sampling import flag_exact_samples
from slicewise.plans.quality.integrity import run_integrity_checks
from slicewise.sources.schemas import DROPOFF_COL, MONTH_COL, PICKUP_COL, TRIP_ID_COL

SEVERITIES = ("low", "medium", "high")

_NULLED_COLUMNS = ("trip_distance", "fare_amount", "payment_type", "tip_amount")
_DROPPED_COLUMNS = {"high": ("fare_amount",)}
_BAD_PAYMENT_CODE = 99


@dataclass(frozen=True, eq=False)
class Fault:
    """A fault that sets ``column`` to ``value`` in a fraction (``share``) of a slice's rows.

    ``symptom`` is a predicate that is true for rows exhibiting the fault.
    """

    name: str
    share: float
    column: str
    value: Column
    symptom: Column


def get_faults(severity: str, columns: Sequence[str]) -> list[Fault]:
    """Return the faults for ``severity`` that apply to the given ``columns``, in injection order."""
    if severity not in SEVERITIES:
        raise ValueError(
            f"The severity must be one of {', '.join(SEVERITIES)}, not {severity!r}."
        )
    null_fraction = 0.01 if severity == "low" else 0.02
    faults = [
        Fault(f"null_{name}", null_fraction, name, F.lit(None), number(name).isNull())
        for name in _NULLED_COLUMNS
    ]
    distance = number("trip_distance")
    negative_distance = -F.abs(F.coalesce(distance, F.lit(1.0)))
    faults.append(
        Fault(
            "negative_distance", 0.01, "trip_distance", negative_distance, distance < 0
        )
    )
    if severity != "low":
        invalid_code = F.lit(_BAD_PAYMENT_CODE)
        faults.append(
            Fault(
                "bad_payment",
                0.01,
                "payment_type",
                invalid_code,
                number("payment_type") == invalid_code,
            )
        )
    if severity != "low" and PICKUP_COL in columns:
        pickup = F.col(PICKUP_COL)
        faults.append(
            Fault(
                "dropoff_before_pickup",
                0.005,
                DROPOFF_COL,
                pickup - minute_interval(5),
                F.col(DROPOFF_COL) < pickup,
            )
        )
    return [fault for fault in faults if fault.column in columns]


def _inject_faults(trips: DataFrame, faults: Sequence[Fault], seed: int) -> DataFrame:
    """Apply the faults in order, flagging each fault's sampled rows in a column named after it."""
    corrupted_trips = flag_exact_samples(
        trips,
        TRIP_ID_COL,
        {fault.name: fault.share for fault in faults},
        [MONTH_COL],
        seed,
    )
    for fault in faults:
        new_value = F.when(F.col(fault.name), fault.value).otherwise(
            F.col(fault.column)
        )
        corrupted_trips = corrupted_trips.withColumn(fault.column, new_value)
    return corrupted_trips


def corrupt_trips(
    trips: DataFrame, severity: str = "medium", seed: int = 0
) -> DataFrame:
    """Return a corrupted copy of each slice. Row selection is deterministic for a given seed."""
    corrupted_trips = _inject_faults(trips, get_faults(severity, trips.columns), seed)
    return corrupted_trips.select(*trips.columns).drop(
        *_DROPPED_COLUMNS.get(severity, ())
    )


def run_fault_injection(
    trips: DataFrame, output_dir: str, severity: str = "medium", seed: int = 0
) -> DataFrame:
    """Inject faults into a copy of ``trips`` and write its integrity check results to ``output_dir``.

    Return the number of rows sampled for each fault and the number exhibiting it before and after injection.
    """
    faults = {fault.name: fault for fault in get_faults(severity, trips.columns)}
    flagged_trips = trips.withColumns(
        {f"had_{name}": fault.symptom for name, fault in faults.items()}
    )
    corrupted_trips = _inject_faults(flagged_trips, list(faults.values()), seed)
    run_integrity_checks(
        corrupted_trips.select(*trips.columns).drop(
            *_DROPPED_COLUMNS.get(severity, ())
        ),
        output_dir,
    )

    def build_count_exprs(name: str) -> list[Column]:
        return [
            F.count_if(name).alias("rows_picked"),
            F.count_if(f"had_{name}").alias("found_before"),
            F.count_if(faults[name].symptom).alias("found_after"),
        ]

    return aggregate_per_column(
        corrupted_trips, [MONTH_COL], list(faults), build_count_exprs, "fault"
    )
