"""Register two regressors as versions of one model and score requests with the version being served."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.functions.columns import evaluate_once
from slicewise.functions.json_values import is_json, parse_json_document
from slicewise.functions.numbers import all_columns_finite, parse_decimal
from slicewise.models.support_vectors import LinearSupportVectorRegressor
from slicewise.models.tree import GREATEST_DEPTH, RegressionTree, TreeSettings
from slicewise.operators.metrics import regression_metrics
from slicewise.operators.reshape import require_columns
from slicewise.operators.sampling import is_held_out
from slicewise.session import run_concurrently
from slicewise.sources.numbering import with_file_order
from slicewise.sources.schemas import TRIP_ID_COL
from slicewise.sources.storage import checkpoint, write_table
from slicewise.sources.tables import read_csv, create_df_from_records
from slicewise.tracking.registry import CANDIDATE, PRODUCTION, ModelRegistry
from slicewise.tracking.runs import Run, RunStore

MODEL_NAME = "tip_regressor"
SERVED_FEATURES = (
    "trip_distance",
    "fare_amount",
    "passenger_count",
    "extra",
    "tolls_amount",
    "congestion_surcharge",
)

_ALGORITHMS = {
    "decision_tree": RegressionTree,
    "linear_svr": LinearSupportVectorRegressor,
}
_INITIAL_ALIASES = {"decision_tree": PRODUCTION, "linear_svr": CANDIDATE}
_REGISTRATION_SCHEMA = (
    "algo string, model_version int, alias_name string, features string, n_rows bigint, test_rows bigint, "
    "rmse double, r2 double"
)


def train_and_register(
    csv_path: str,
    registry: ModelRegistry,
    run_store: RunStore,
    name: str = MODEL_NAME,
    feature_cols: Sequence[str] = SERVED_FEATURES,
    target_col: str = "tip_amount",
    seed: int = 0,
    max_depth: int = GREATEST_DEPTH,
) -> DataFrame:
    """Train and register a decision tree as production and a linear SVR as candidate; return one row per model.

    Rows with non-finite values are dropped. Both models are evaluated on the same random 25% holdout.
    """
    spark = registry.spark
    signature = dict.fromkeys(feature_cols, "double")
    df = read_csv(
        spark, csv_path, signature | {target_col: "double", TRIP_ID_COL: "bigint"}
    )
    require_columns(df, [*feature_cols, target_col])
    if TRIP_ID_COL not in df.columns:
        df, _ = with_file_order(df, TRIP_ID_COL, "csv")
    df = checkpoint(
        df.filter(all_columns_finite(*feature_cols, target_col)).select(
            TRIP_ID_COL, *feature_cols, target_col
        )
    )
    is_test = is_held_out(TRIP_ID_COL, 0.25, seed)
    hyperparams = {
        "decision_tree": {
            "settings": TreeSettings(max_depth, min_leaf_rows=10, seed=seed)
        },
        "linear_svr": {"penalty": 1.0, "epsilon": 0.2},
    }

    def train(algo: str) -> Run:
        with run_store.start(
            "train", {"algo": algo, "data": csv_path, **hyperparams[algo]}
        ) as run:
            model = _ALGORITHMS[algo].fit(
                df.filter(~is_test), feature_cols, target_col, **hyperparams[algo]
            )
            scored_df = model.predict(df.filter(is_test))
            run.metrics = (
                scored_df.agg(
                    F.count("*").alias("test_rows"), *regression_metrics(target_col)
                )
                .first()
                .asDict()
            )
            model.save(spark, run.path("model"))
            run.model_uri = run.path("model")
        return run

    n_rows, *training_runs = run_concurrently(
        spark, df.count, *(partial(train, algo) for algo in _ALGORITHMS)
    )
    registrations = []
    for (algo, alias), run in zip(_INITIAL_ALIASES.items(), training_runs):
        tags = {"algo": algo, "features": ",".join(feature_cols)}
        metric_tags = {
            key: f"{run.metrics[key]:.6f}"
            for key in ("rmse", "r2")
            if run.metrics[key] is not None
        }
        version = registry.register(name, run.model_uri, signature, tags | metric_tags)
        registrations.append(
            tags
            | run.metrics
            | {"model_version": version, "alias_name": alias, "n_rows": n_rows}
        )
    registry.set_aliases(
        name, {entry["alias_name"]: entry["model_version"] for entry in registrations}
    )
    return create_df_from_records(spark, registrations, _REGISTRATION_SCHEMA)


def _parse_request_payload(payload_col: str) -> Column:
    schema = "dataframe_split struct<columns: array<string>, data: array<variant>>"
    return parse_json_document(payload_col, schema)["dataframe_split"]


def find_malformed_requests(requests_df: DataFrame) -> DataFrame:
    """Return the requests whose payload is missing or malformed, each with a ``reason``."""
    parsed_payload = _parse_request_payload("payload")
    reason = (
        F.when(F.col("payload").isNull(), "no_payload")
        .when(~is_json("payload"), "invalid_json")
        .when(parsed_payload["columns"].isNull(), "no_column_list")
        .when(parsed_payload["data"].isNull(), "no_data_list")
    )
    return (
        requests_df.select("request_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def parse_request_rows(
    requests_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Explode ``dataframe_split`` payloads into rows with ``row_no``, the ``feature_cols`` and a ``valid`` flag.

    A row is valid if it has exactly one value per column and every feature is a finite number or numeric string.
    """
    column_names = F.col("columns")
    cells = F.col("cells")

    def get_feature_value(feature: str) -> Column:
        return F.when(
            F.size(cells) == F.size(column_names),
            F.get(cells, F.array_position(column_names, feature).cast("int") - 1),
        )

    return (
        requests_df.select("request_id", "payload")
        .distinct()
        .select(
            "request_id",
            evaluate_once(_parse_request_payload("payload")).alias("table"),
        )
        .select(
            "request_id",
            "table.columns",
            F.posexplode("table.data").alias("row_no", "entry"),
        )
        .filter(column_names.isNotNull())
        .withColumn("cells", F.try_variant_get("entry", "$", "array<string>"))
        .select(
            "request_id",
            "row_no",
            *(get_feature_value(feature).alias(feature) for feature in feature_cols),
        )
        .withColumns({feature: parse_decimal(feature) for feature in feature_cols})
        .withColumn("valid", all_columns_finite(*feature_cols))
    )


@dataclass(frozen=True)
class Scorer:
    """A scorer pinned to one registered model version. Reassigning an alias only affects scorers loaded afterwards."""

    version: int
    features: Sequence[str]
    model: RegressionTree | LinearSupportVectorRegressor

    @classmethod
    def load(
        cls, registry: ModelRegistry, name: str = MODEL_NAME, alias: str = PRODUCTION
    ) -> Scorer:
        """Load the model version that the alias points to."""
        version = registry.resolve(name, alias)
        if version is None:
            raise LookupError(f"Model {name} has no alias {alias}.")
        record = registry.describe(name, version)
        model = _ALGORITHMS[record["tags"]["algo"]].load(
            registry.spark, record["model_uri"]
        )
        return cls(version, list(record["signature"]), model)

    def score(
        self, requests_df: DataFrame, report_path: str | None = None
    ) -> DataFrame:
        """Score each data row of the deduplicated requests, writing malformed requests to ``report_path`` if given.

        Invalid rows get a null ``prediction``.
        """
        if report_path:
            write_table(find_malformed_requests(requests_df), report_path, "json")
        scored_df = self.model.predict(parse_request_rows(requests_df, self.features))
        return scored_df.withColumn(
            "prediction", F.when(F.col("valid"), F.col("prediction"))
        )
