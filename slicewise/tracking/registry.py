"""Model registry with numbered versions and aliases that assign roles to versions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.operators.joins import join_lookup
from slicewise.operators.reshape import union_by_name
from slicewise.sources import storage
from slicewise.sources.keyed_table import KeyedTable
from slicewise.sources.tables import create_df_from_rows

PRODUCTION = "production"
CANDIDATE = "candidate"
PREVIOUS_PRODUCTION = "previous_production"


def promote_candidate_aliases(aliases: DataFrame) -> DataFrame:
    """Promote each model's candidate to production, keeping the old production version for rollback.

    Returns all aliases after promotion, each with its ``old_version`` and whether its model was promoted
    (``flipped``). Models missing the production or candidate alias are unchanged.
    """
    alias = F.col("alias_name")

    def get_alias_version(name: str) -> Column:
        return F.max(F.when(alias == name, F.col("model_version"))).alias(name)

    alias_versions = (
        aliases.groupBy("model_name")
        .agg(
            get_alias_version(PRODUCTION),
            get_alias_version(CANDIDATE),
            get_alias_version(PREVIOUS_PRODUCTION),
        )
        .withColumn(
            "flipped", F.col(PRODUCTION).isNotNull() & F.col(CANDIDATE).isNotNull()
        )
    )
    first_promotions = alias_versions.filter(
        F.col("flipped") & F.col(PREVIOUS_PRODUCTION).isNull()
    )
    new_aliases = first_promotions.withColumn("alias_name", F.lit(PREVIOUS_PRODUCTION))
    new_version = F.when(alias == PRODUCTION, F.col(CANDIDATE)).when(
        alias == PREVIOUS_PRODUCTION, F.col(PRODUCTION)
    )
    return union_by_name(
        [join_lookup(aliases, alias_versions, ["model_name"]), new_aliases]
    ).select(
        "model_name",
        "alias_name",
        F.coalesce(F.when(F.col("flipped"), new_version), "model_version").alias(
            "model_version"
        ),
        F.col("model_version").alias("old_version"),
        "flipped",
    )


@dataclass(frozen=True)
class ModelRegistry:
    """A single-writer model registry stored under ``root``. Writes are append-only, so history is preserved."""

    spark: SparkSession
    root: str

    @property
    def aliases(self) -> KeyedTable:
        """The table that maps each model alias to a version."""
        schema = "model_name string, alias_name string, model_version int"
        return KeyedTable(
            self.spark, f"{self.root}/aliases", ("model_name", "alias_name"), schema
        )

    def register(
        self,
        name: str,
        model_uri: str,
        signature: Mapping[str, str],
        tags: Mapping[str, Any],
    ) -> int:
        """Register a saved model as the next version of ``name``, creating the model entry if needed.

        Registering the latest version's URI again returns that version, so retries are idempotent.
        """
        latest = max(self.versions(name), default=0)
        if latest and self.describe(name, latest)["model_uri"] == model_uri:
            return latest
        record = {"model_uri": model_uri, "signature": signature, "tags": tags}
        storage.write_json(
            self.spark, f"{self.root}/models/{name}/versions/{latest + 1}.json", record
        )
        return latest + 1

    def versions(self, name: str) -> list[int]:
        """List a model's version numbers in ascending order."""
        files = storage.list_dir(self.spark, f"{self.root}/models/{name}/versions")
        return sorted(int(file.removesuffix(".json")) for file in files)

    def describe(self, name: str, version: int) -> dict[str, Any]:
        """Return a version's ``model_uri``, input ``signature`` and current ``tags``."""
        record = storage.read_json(
            self.spark, f"{self.root}/models/{name}/versions/{version}.json"
        )
        changelog_dir = self._tag_changes(name, version)
        for file in storage.list_dir(self.spark, changelog_dir):
            record["tags"] |= storage.read_json(self.spark, f"{changelog_dir}/{file}")
        return record

    def tag(self, name: str, version: int, tags: Mapping[str, Any]) -> None:
        """Add or replace tags on a version."""
        changelog_dir = self._tag_changes(name, version)
        storage.write_json(
            self.spark,
            f"{changelog_dir}/{len(storage.list_dir(self.spark, changelog_dir)):06d}.json",
            tags,
        )

    def set_aliases(self, name: str, versions: Mapping[str, int]) -> None:
        """Point a model's aliases at the given versions in a single upsert."""
        rows = [(name, alias, version) for alias, version in versions.items()]
        self.aliases.upsert(create_df_from_rows(self.spark, rows, self.aliases.schema))

    def resolve(self, name: str, alias: str) -> int | None:
        """Return the version that an alias currently points to, or None if the alias does not exist."""
        row = (
            self.aliases.read()
            .filter((F.col("model_name") == name) & (F.col("alias_name") == alias))
            .first()
        )
        return row and row.model_version

    def flip(self, report_path: str, name: str | None = None) -> DataFrame:
        """Apply :func:`promote_candidate_aliases` to one or all models, writing skipped models to ``report_path``.

        Both aliases change in one upsert, so an interruption cannot leave production without its rollback target.
        """
        current = self.aliases.read()
        updated = storage.checkpoint(
            promote_candidate_aliases(
                current.filter(F.col("model_name") == name) if name else current
            )
        )
        storage.write_table(
            updated.filter(~F.col("flipped")).select("model_name").distinct(),
            report_path,
            "json",
        )
        changed = updated.filter(
            ~F.col("model_version").eqNullSafe(F.col("old_version"))
        )
        self.aliases.upsert(changed.select(current.columns))
        return updated

    def _tag_changes(self, name: str, version: int) -> str:
        return f"{self.root}/models/{name}/tags/{version}"
