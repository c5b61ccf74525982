"""Analysis of tracked run metadata: parameters, feature lists and registered model versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.json_values import is_text, parse_json_document
from slicewise.functions.numbers import is_numeric_string
from slicewise.functions.times import is_datetime_string
from slicewise.tracking.runs import TRAINING_STEPS


def infer_text_types(
    df: DataFrame, key_col: str, value_col: str, min_fraction: float = 0.8
) -> DataFrame:
    """Infer each key's type: datetime or number if more than ``min_fraction`` of its values parse as such, else text."""
    trimmed = F.trim(value_col)
    n_entries = F.count("*")
    inferred_type = F.when(F.col("datetime_frac") > min_fraction, "datetime").when(
        F.col("number_frac") > min_fraction, "number"
    )
    return (
        df.filter(F.col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(
            n_entries.alias("n_entries"),
            (F.count_if(is_numeric_string(trimmed)) / n_entries).alias("number_frac"),
            (F.count_if(is_datetime_string(trimmed)) / n_entries).alias(
                "datetime_frac"
            ),
        )
        .withColumn("inferred_type", inferred_type.otherwise("text"))
    )


def check_spec_alignment(
    runs: DataFrame, available_features: Sequence[str]
) -> DataFrame:
    """Check whether ``available_features`` covers each training run's saved feature list."""
    spec_features = F.col("listed")
    missing_features = F.col("missing_features")
    feature_names = F.when(
        (F.size(spec_features) > 0) & F.forall(spec_features, is_text),
        spec_features.cast("array<string>"),
    )
    alignment = (
        F.when(missing_features.isNull(), "no_spec")
        .when(F.size(missing_features) > 0, "missing_features")
        .otherwise("aligned")
    )
    return (
        runs.filter(F.col("run_step").isin(*TRAINING_STEPS))
        .select(
            "run_id",
            parse_json_document("feature_spec", "feature_cols array<variant>")[
                "feature_cols"
            ].alias("listed"),
        )
        .select("run_id", feature_names.alias("names"))
        .withColumn(
            "missing_features",
            F.filter("names", lambda name: ~name.isin(list(available_features))),
        )
        .select(
            "run_id",
            alignment.alias("alignment"),
            F.array_size("names").alias("n_features"),
            missing_features,
        )
    )


def get_registered_aliases(runs: DataFrame) -> DataFrame:
    """Build the model alias table from the runs, keeping the highest version when several share an alias."""
    return (
        runs.select(
            "model_name", F.explode("aliases").alias("alias_name"), "model_version"
        )
        .dropna()
        .groupBy("model_name", "alias_name")
        .agg(F.max("model_version").alias("model_version"))
    )
