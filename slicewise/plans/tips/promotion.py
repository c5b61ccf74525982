"""Champion/challenger flow for new batches: quality gates, evaluation, conditional retraining and promotion.

Each step writes a JSON record to the batch's directory and is skipped if that record already exists, so
rerunning an interrupted flow resumes at the failed step. Batches processed together share their scans:
one per gate, and one for the features used to train and evaluate all models.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from slicewise.models.tree import RegressionTree, TreeSettings
from slicewise.models.tree_tables import LookupTableTree
from slicewise.operators.metrics import regression_metrics
from slicewise.plans.quality.gates import REJECT, hard_gate, evaluate_soft_gate
from slicewise.plans.tips.features import get_feature_names
from slicewise.plans.tips.model import (
    fit_tip_model,
    load_tip_model,
    predict_tips,
    save_tip_model,
)
from slicewise.plans.tips.stored_features import FeatureCache
from slicewise.plans.tips.vulnerabilities import ScanSettings, scan_model
from slicewise.session import run_concurrently
from slicewise.sources import storage
from slicewise.sources.schemas import CARD, MONTH_COL, TRIP_COLUMNS
from slicewise.sources.slices import Slice, union_slices, read_slice
from slicewise.sources.tables import create_df_from_records
from slicewise.tracking.registry import ModelRegistry
from slicewise.tracking.runs import RunStore

CHAMPION = "champion"
APPROVED = "approved"

Record = dict[str, Any]

_OUTCOME_SCHEMA = (
    "file_month string, n_rows bigint, rejected boolean, eval_rows bigint, window_months array<string>, "
    "window_rows bigint, rmse_baseline double, rmse_champion double, retrained boolean, rmse_candidate double, "
    "rmse_candidate_ref double, promoted boolean, champion_version int, champion_months array<string>"
)


@dataclass(frozen=True)
class PromotionCriteria:
    """Retraining and promotion thresholds, as fractions of the champion's RMSE.

    Retraining is triggered when the batch RMSE exceeds the reference RMSE by more than ``max_decay``.
    The candidate must improve by more than ``min_improvement`` on the batch, regress by at most
    ``max_reference_loss`` on the reference, and pass the vulnerability ``scan`` if one is configured.
    """

    max_decay: float = 0.1
    min_improvement: float = 0.01
    max_reference_loss: float = 0.05
    scan: ScanSettings | None = None


def _get_slice_lineage(data_slice: Slice) -> Record:
    return {
        MONTH_COL: data_slice.month,
        "name": data_slice.name,
        "path": data_slice.path,
    }


def _count_card_rows() -> Column:
    return F.count_if(F.col("payment_type") == CARD).alias("card_rows")


class PromotionFlow:
    """Promotion workflow for one named model, storing batch records, runs and the registry under ``output_dir``.

    Candidates train on the last ``rolling_months`` accepted months before their batch, with the reference counting
    as one month. By default, they train on an expanding window of all accepted months.
    """

    def __init__(
        self,
        reference: Slice,
        output_dir: str,
        model_name: str = "tip_model",
        criteria: PromotionCriteria = PromotionCriteria(),
        settings: TreeSettings = TreeSettings(),
        rolling_months: int | None = None,
    ) -> None:
        if rolling_months is not None and rolling_months < 1:
            raise ValueError("A rolling window needs at least one month.")
        self._spark = reference.rows.sparkSession
        self.reference = reference
        self.folder = output_dir
        self._name = model_name
        self._criteria = criteria
        self._settings = settings
        self._rolling_months = rolling_months
        self._slices = {reference.month: reference}
        self._features = FeatureCache(self._spark)
        self._models: dict[str, RegressionTree] = {}
        self.registry = ModelRegistry(self._spark, f"{output_dir}/registry")
        self.runs = RunStore(self._spark, f"{output_dir}/experiments", model_name)
        config = {
            "reference": reference.name,
            "model_name": model_name,
            "rolling_months": rolling_months,
        }
        storage.register_output_config(self._spark, output_dir, config)

    def run(self, batches: Sequence[Slice]) -> DataFrame:
        """Process the batches in month order and return one decision row per batch."""
        batches = sorted(batches, key=lambda batch: batch.month)
        self._slices |= {batch.month: batch for batch in batches}
        run_concurrently(
            self._spark, self._ensure_champion, lambda: self._admit(batches)
        )
        decisions = [
            self._step(batch.month, "decision", partial(self._decide, batch))
            for batch in batches
        ]
        return create_df_from_records(self._spark, decisions, _OUTCOME_SCHEMA)

    def decisions(self) -> DataFrame:
        """Return one row per batch with a saved decision, including those from earlier runs of the flow."""
        paths = [self.record_path(month, "decision") for month in self._months()]
        records = [
            storage.read_json(self._spark, path)
            for path in paths
            if storage.exists(self._spark, path)
        ]
        return create_df_from_records(self._spark, records, _OUTCOME_SCHEMA)

    def record_path(self, month: str, step: str) -> str:
        """Return the path of a batch's step record, such as ``gate``, ``evaluation``, ``candidate`` or ``decision``."""
        return f"{self.folder}/batches/{month}/{step}.json"

    def _step(self, month: str, step: str, compute_fn: Callable[[], Record]) -> Record:
        return storage.load_or_compute(
            self._spark, self.record_path(month, step), compute_fn
        )

    def _read(self, month: str, step: str) -> Record:
        return storage.read_json(self._spark, self.record_path(month, step))

    def _without(self, step: str, batches: Sequence[Slice]) -> list[Slice]:
        return [
            batch
            for batch in batches
            if not storage.exists(self._spark, self.record_path(batch.month, step))
        ]

    def _months(self) -> list[str]:
        return storage.list_dir(self._spark, f"{self.folder}/batches")

    def _reference_record(self) -> Record:
        """Return the reference slice's lineage and row counts, using the same keys as a gate record."""

        def build_record() -> Record:
            row_counts = (
                union_slices([self.reference])
                .agg(F.count("*").alias("n_rows"), _count_card_rows())
                .first()
            )
            return _get_slice_lineage(self.reference) | row_counts.asDict()

        return storage.load_or_compute(
            self._spark, f"{self.folder}/reference.json", build_record
        )

    def _ensure_champion(self) -> None:
        if self.registry.resolve(self._name, CHAMPION) is None:
            train = partial(self._train, "train", [self._reference_record()])
            bootstrap_record = storage.load_or_compute(
                self._spark, f"{self.folder}/bootstrap.json", train
            )
            version = self._register(
                bootstrap_record, {"role": CHAMPION, "promotion_reason": "bootstrap"}
            )
            self.registry.set_aliases(self._name, {CHAMPION: version})

    def _admit(self, batches: Sequence[Slice]) -> None:
        """Run the quality gates and cache features for accepted batches that have no decision yet."""
        self._gate(batches)
        pending = self._without("decision", batches)
        self._features.add(
            [
                batch
                for batch in pending
                if self._read(batch.month, "gate")["verdict"] != REJECT
            ]
        )

    def _gate(self, batches: Sequence[Slice]) -> None:
        """Run the quality gates on all new batches together.

        A batch with missing columns goes through the hard gate separately, because a union would add those columns.
        """
        new_batches = self._without("gate", batches)
        if not new_batches:
            return
        full_schema_batches = [
            batch
            for batch in new_batches
            if set(TRIP_COLUMNS) <= set(batch.rows.columns)
        ]
        gate_dfs = [
            hard_gate(batch.rows)
            for batch in new_batches
            if batch not in full_schema_batches
        ]
        gate_dfs += (
            [hard_gate(union_slices(full_schema_batches), also=[_count_card_rows()])]
            if full_schema_batches
            else []
        )
        warnings, *gate_results = run_concurrently(
            self._spark,
            evaluate_soft_gate(self.reference.rows, union_slices(new_batches))
            .filter("integrity_warn")
            .collect,
            *(gate_df.collect for gate_df in gate_dfs),
        )
        verdicts_by_month = {
            row[MONTH_COL]: row.asDict() for rows in gate_results for row in rows
        }
        for batch in new_batches:
            record = verdicts_by_month.get(
                batch.month, {"n_rows": 0, "verdict": REJECT, "reasons": ["no_rows"]}
            )
            record["warnings"] = [
                warning.asDict()
                for warning in warnings
                if warning[MONTH_COL] == batch.month
            ]
            storage.write_json(
                self._spark,
                self.record_path(batch.month, "gate"),
                record | _get_slice_lineage(batch),
            )

    def _decide(self, batch: Slice) -> Record:
        gate_record = self._read(batch.month, "gate")
        decision = {
            MONTH_COL: batch.month,
            "n_rows": gate_record["n_rows"],
            "criteria": asdict(self._criteria),
            "integrity_warn": bool(gate_record["warnings"]),
            "rejected": gate_record["verdict"] == REJECT,
            "retrained": False,
            "promoted": False,
        }
        if decision["rejected"]:
            champion = self.registry.resolve(self._name, CHAMPION)
            decision |= {
                "champion_version": champion,
                "action": REJECT,
                "reason": ", ".join(gate_record["reasons"]),
            }
            decision["inputs"] = self._lineage([], gate_record)
        else:
            decision |= self._evaluate_and_challenge(batch, gate_record)
        champion = self.registry.describe(self._name, decision["champion_version"])
        return decision | {"champion_months": champion["tags"]["trained_on_batches"]}

    def _evaluate_and_challenge(self, batch: Slice, gate_record: Record) -> Record:
        window_records = self._window_before(batch)
        outcome = self._step(
            batch.month,
            "evaluation",
            partial(self._evaluate_champion, batch, gate_record),
        ) | {
            "window_months": [record[MONTH_COL] for record in window_records],
            "window_rows": sum(record["card_rows"] for record in window_records),
        }
        retrain_threshold = (1 + self._criteria.max_decay) * outcome["rmse_baseline"]
        if not outcome["eval_rows"] or outcome["rmse_champion"] <= retrain_threshold:
            return outcome | {"action": "keep_champion", "reason": "stable"}
        if not outcome["window_rows"]:
            return outcome | {"action": "keep_champion", "reason": "no_training_rows"}
        candidate = self._step(
            batch.month,
            "candidate",
            partial(self._train, "retrain", window_records, gate_record),
        )
        return (
            outcome
            | self._challenge(batch, candidate, outcome)
            | {"inputs": self._lineage(window_records, gate_record)}
        )

    def _evaluate_champion(self, batch: Slice, gate_record: Record) -> Record:
        version = self.registry.resolve(self._name, CHAMPION)
        champion = self.registry.describe(self._name, version)
        # Score only this batch, because the champion may change before later batches are evaluated.
        (batch_metrics,) = self._score(self._model(champion["model_uri"]), [batch])
        return {
            "champion_version": version,
            "eval_rows": gate_record["card_rows"],
            "rmse_champion": batch_metrics.get("rmse"),
            "rmse_baseline": champion["tags"]["rmse_reference"],
            "inputs": self._lineage([], gate_record),
        }

    def _score(self, model: RegressionTree, slices: Sequence[Slice]) -> list[Record]:
        """Compute the model's metrics per slice in a single pass. A slice without card trips gets an empty record."""
        scored_df = predict_tips(
            LookupTableTree(model.medians, model.tree), self._features.rows(slices)
        )
        metrics_df = scored_df.groupBy(MONTH_COL).agg(*regression_metrics())
        metrics_by_month = {
            metrics.pop(MONTH_COL): metrics
            for metrics in map(Row.asDict, metrics_df.collect())
        }
        return [metrics_by_month.get(data_slice.month, {}) for data_slice in slices]

    def _challenge(self, batch: Slice, candidate: Record, evaluation: Record) -> Record:
        """Validate a candidate, register it regardless of the result, and promote it if it is approved."""
        batch_rmse = candidate["rmse_batch"]
        reference_rmse = candidate["rmse_reference"]
        if (
            not batch_rmse
            < (1 - self._criteria.min_improvement) * evaluation["rmse_champion"]
        ):
            reason = "no_gain"
        elif (
            reference_rmse
            > (1 + self._criteria.max_reference_loss) * evaluation["rmse_baseline"]
        ):
            reason = "worse_on_reference"
        elif self._criteria.scan and self._has_findings(
            batch, self._model(candidate["model_uri"])
        ):
            reason = "scan_findings"
        else:
            reason = APPROVED
        promoted = reason == APPROVED
        champion_version = evaluation["champion_version"]
        validation_tags = {
            "validation_status": APPROVED if promoted else "rejected",
            "decision_reason": reason,
        }
        version = self._register(
            candidate,
            {"role": "candidate", "eval_batch_id": batch.month, **validation_tags},
        )
        if promoted:
            self.registry.set_aliases(self._name, {CHAMPION: version})
            self.registry.tag(
                self._name,
                champion_version,
                {"role": "previous_champion", "demoted_at": batch.month},
            )
            promotion_tags = {
                "role": CHAMPION,
                "promoted_at": batch.month,
                "promotion_reason": f"beat version {champion_version}",
            }
            self.registry.tag(self._name, version, promotion_tags)
        return {
            "retrained": True,
            "rmse_candidate": batch_rmse,
            "rmse_candidate_ref": reference_rmse,
            "promoted": promoted,
            "champion_version": version if promoted else champion_version,
            "action": "promote" if promoted else "keep_champion",
            "reason": reason,
        }

    def _has_findings(self, batch: Slice, model: RegressionTree) -> bool:
        def run_scan() -> Record:
            findings_df = scan_model(
                model, self._features.rows([batch]), self._criteria.scan
            ).filter("finding")
            return {"findings": [finding.asDict() for finding in findings_df.collect()]}

        return bool(self._step(batch.month, "scan", run_scan)["findings"])

    def _window_before(self, batch: Slice) -> list[Record]:
        """Return the monthly records in the training window for ``batch``, including those from earlier flow runs."""
        gate_records = [
            self._read(month, "gate") for month in self._months() if month < batch.month
        ]
        accepted = [
            self._reference_record(),
            *(record for record in gate_records if record["verdict"] != REJECT),
        ]
        return accepted[-self._rolling_months :] if self._rolling_months else accepted

    def _lineage(self, training: Sequence[Record], *evaluation: Record) -> list[Record]:
        records_by_context = {
            "reference": [self._reference_record()],
            "evaluation": evaluation,
            "training": training,
        }
        return [
            {
                "name": record["name"],
                "path": record["path"],
                "context": context,
                "rows": record["n_rows"],
            }
            for context, records in records_by_context.items()
            for record in records
        ]

    def _reopen(self, gate_record: Record) -> Slice:
        batch = read_slice(self._spark, gate_record["path"])
        if batch.month != gate_record[MONTH_COL]:
            raise ValueError(
                f"The batch of {gate_record[MONTH_COL]} has no file of its own; pass it along with the new ones."
            )
        return batch

    def _train(
        self, step: str, window_records: Sequence[Record], *evaluation: Record
    ) -> Record:
        """Fit a model on the training window and log the run with its lineage and its reference and batch RMSE."""
        slices = [
            self._slices.get(record[MONTH_COL]) or self._reopen(record)
            for record in window_records
        ]
        months = [data_slice.month for data_slice in slices]
        features_df = self._features.rows(slices)
        eval_batches = [self._slices[record[MONTH_COL]] for record in evaluation]
        with self.runs.start(step, asdict(self._settings) | {"months": months}) as run:
            run.inputs = self._lineage(window_records, *evaluation)
            medians = self._features.medians(slices, get_feature_names(features_df))
            model = self._models[run.path("model")] = fit_tip_model(
                features_df, self._settings, medians
            )
            run.model_uri, (reference_metrics, *batch_metrics) = run_concurrently(
                self._spark,
                lambda: save_tip_model(model, features_df, run.path("model")),
                lambda: self._score(model, [self.reference, *eval_batches]),
            )
            scores = {"rmse_reference": reference_metrics["rmse"]}
            if eval_batches:
                scores["rmse_batch"] = batch_metrics[0]["rmse"]
            run.metrics = reference_metrics | scores
        return {"model_uri": run.model_uri, "trained_on_batches": months, **scores}

    def _register(self, training_record: Record, tags: Record) -> int:
        signature = dict.fromkeys(
            self._model(training_record["model_uri"]).medians, "double"
        )
        return self.registry.register(
            self._name, training_record["model_uri"], signature, training_record | tags
        )

    def _model(self, model_uri: str) -> RegressionTree:
        if model_uri not in self._models:
            self._models[model_uri] = load_tip_model(self._spark, model_uri)
        return self._models[model_uri]
