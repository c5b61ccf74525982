"""Quality gates for raw batches: hard rules reject a batch; soft checks against reference data only warn."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.functions.columns import is_true
from slicewise.functions.numbers import (
    exact_fraction,
    number,
    null_to_zero,
    floor_fraction_of,
)
from slicewise.operators.reshape import (
    aggregate_per_column,
    present,
    value_counts,
    nan_to_null,
)
from slicewise.plans.quality import policy
from slicewise.sources.schemas import (
    DROPOFF_COL,
    MONTH_COL,
    PICKUP_COL,
    TRIP_COLUMNS,
    TRIP_COLUMN_TYPES,
)

ACCEPT, REJECT = "accept", "reject_batch"


def hard_rules() -> dict[str, Column]:
    """Return the row-level violation condition for each hard rule."""
    return {
        "invalid_datetime": F.col(PICKUP_COL).isNull() | F.col(DROPOFF_COL).isNull(),
        "missing_target": number("tip_amount").isNull(),
        "negative_distance": number("trip_distance") < 0,
        "dropoff_before_pickup": F.col(DROPOFF_COL) < F.col(PICKUP_COL),
    }


def with_verdict(
    counts: DataFrame,
    missing_columns: Sequence[str] = (),
    tolerance: float = policy.HARD_RULE_TOLERANCE,
) -> DataFrame:
    """Add ``reasons`` and ``verdict`` based on ``n_rows`` and the violation count for each hard rule."""
    max_violations = floor_fraction_of("n_rows", tolerance)
    rule_reasons = [F.when(F.col(rule) > max_violations, rule) for rule in hard_rules()]
    schema_reasons = [F.lit(f"missing_column:{name}") for name in missing_columns]
    with_reasons = counts.withColumn(
        "reasons",
        F.sort_array(F.array_compact(F.array(*rule_reasons, *schema_reasons))),
    )
    return with_reasons.withColumn(
        "verdict", F.when(F.size("reasons") > 0, REJECT).otherwise(ACCEPT)
    )


def hard_gate(
    trips: DataFrame,
    required_columns: Sequence[str] = TRIP_COLUMNS,
    tolerance: float = policy.HARD_RULE_TOLERANCE,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Reject each batch that is missing a required column or whose violation rate for a rule exceeds ``tolerance``.

    Additional aggregates in ``also`` are computed in the same pass.
    """
    null_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in TRIP_COLUMN_TYPES.items()
        if name not in trips.columns
    }
    violations = [
        F.count_if(condition).alias(rule) for rule, condition in hard_rules().items()
    ]
    counts = (
        trips.withColumns(null_cols)
        .groupBy(MONTH_COL)
        .agg(F.count("*").alias("n_rows"), *violations, *also)
    )
    return with_verdict(
        counts,
        [name for name in required_columns if name not in trips.columns],
        tolerance,
    )


def detect_missingness_spikes(
    reference: DataFrame,
    batches: DataFrame,
    columns: Sequence[str],
    tolerance: float = policy.MISSING_SPIKE_TOLERANCE,
) -> DataFrame:
    """Flag each batch's columns whose missing fraction exceeds the reference's by more than ``tolerance``.

    Uses integer arithmetic so that an increase exactly equal to the tolerance is not flagged.
    """

    def count_missing(
        trips: DataFrame, group_cols: Sequence[str], prefix: str
    ) -> DataFrame:
        def count_exprs(name: str) -> list[Column]:
            return [
                F.count_if(nan_to_null(trips, name).isNull()).alias("gaps"),
                F.count("*").alias("rows"),
            ]

        decimal_counts = F.struct("gaps", "rows").cast(
            "struct<gaps: decimal(16), rows: decimal(16)>"
        )
        counts = aggregate_per_column(
            trips, group_cols, present(trips, columns), count_exprs
        ).filter(F.col("rows") > 0)
        missing_frac = F.try_divide("gaps", "rows").alias(f"{prefix}_missing_frac")
        return counts.select(
            *group_cols, "column_name", decimal_counts.alias(prefix), missing_frac
        )

    ref = F.col("ref")
    cur = F.col("cur")
    threshold = exact_fraction(tolerance)
    scaled_increase = cur["gaps"] * ref["rows"] - ref["gaps"] * cur["rows"]
    is_spike = (
        scaled_increase * threshold.denominator
        > cur["rows"] * ref["rows"] * threshold.numerator
    )
    return (
        count_missing(batches, [MONTH_COL], "cur")
        .join(count_missing(reference, [], "ref"), "column_name")
        .select(
            MONTH_COL,
            "column_name",
            "ref_missing_frac",
            "cur_missing_frac",
            is_spike.alias("missing_spike"),
        )
    )


def count_unseen_categories(
    reference: DataFrame, batches: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count values absent from the reference and the rows containing them, omitting columns that have none."""
    reference_values = value_counts(reference, [], present(reference, columns))
    return (
        value_counts(batches, [MONTH_COL], present(batches, columns))
        .filter(F.col("value").isNotNull())
        .join(reference_values, ["column_name", "value"], "left_anti")
        .groupBy(MONTH_COL, "column_name")
        .agg(F.count("*").alias("unseen_values"), F.sum("n").alias("unseen_rows"))
    )


def evaluate_soft_gate(
    reference: DataFrame,
    batches: DataFrame,
    columns: Sequence[str] = TRIP_COLUMNS,
    categorical_cols: Sequence[str] = policy.CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Set ``integrity_warn`` for each batch and column with a missingness spike or unseen categories."""
    is_categorical = F.col("column_name").isin(*categorical_cols)
    return (
        detect_missingness_spikes(reference, batches, columns)
        .join(
            count_unseen_categories(reference, batches, categorical_cols),
            [MONTH_COL, "column_name"],
            "left",
        )
        .withColumns(
            {
                name: F.when(is_categorical, null_to_zero(name))
                for name in ("unseen_values", "unseen_rows")
            }
        )
        .withColumn(
            "integrity_warn",
            F.col("missing_spike") | is_true(F.col("unseen_values") > 0),
        )
    )
