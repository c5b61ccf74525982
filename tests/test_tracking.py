"""Tests for run tracking and the model registry."""

import pytest
from slicewise.tracking.registry import ModelRegistry
from tests.helpers import assert_rows_equal, read_json_lines


def test_register_increments_version_and_is_idempotent(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    assert [
        registry.register("m", uri, {"x": "double"}, {"role": "new"})
        for uri in ("a", "b", "b")
    ] == [1, 2, 2]
    registry.tag("m", 1, {"role": "old", "note": "kept"})
    registry.tag("m", 1, {"role": "older"})
    assert registry.describe("m", 1)["tags"] == {"role": "older", "note": "kept"}


def test_candidate_promotion_is_atomic_and_reports_skipped_models(spark, tmp_path):
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    registry.set_aliases("ready", {"production": 1, "candidate": 2})
    registry.set_aliases("lonely", {"candidate": 5})
    registry.flip(f"{tmp_path}/skipped")
    assert registry.aliases.latest_version() == 2
    promoted_aliases = [
        ("ready", "previous_production", 1),
        ("ready", "production", 2),
        ("ready", "candidate", 2),
    ]
    assert_rows_equal(
        registry.aliases.read(), [*promoted_aliases, ("lonely", "candidate", 5)]
    )
    assert read_json_lines(tmp_path / "skipped") == [{"model_name": "lonely"}]
