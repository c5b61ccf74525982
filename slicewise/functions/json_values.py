"""Strict parsing of JSON documents whose values may be of any type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slicewise.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: ColumnOrName) -> Column:
    """Return true if the text is exactly one standard JSON value with no trailing content.

    Spark's parser stops after the first value, so the text is wrapped in an array followed by a sentinel, which must
    parse as the second and last element. The sentinel is the text's own hash, so the input cannot spoof it.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return F.slice(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    ).eqNullSafe(F.array(sentinel))


def parse_json_document(text: ColumnOrName, schema: str) -> Column:
    """Parse a JSON document with the given ``schema``; return null unless the entire text is valid JSON.

    On its own, ``from_json`` returns partial results for malformed input and ignores anything after the first value.
    """
    return F.when(is_json(text), F.from_json(text, schema, _STRICT_JSON_OPTIONS))


def get_json_string(variant: ColumnOrName, path: str) -> Column:
    """Return the value at ``path`` as a string, or null if it is missing or JSON null."""
    return F.try_variant_get(variant, path, "string")


def get_json_integer(variant: ColumnOrName, path: str) -> Column:
    """Return the value at ``path`` if it is a JSON number with no fractional part, otherwise null."""
    json_text = F.to_json(F.try_variant_get(variant, path, "variant"))
    as_double = json_text.try_cast("double")
    return F.coalesce(
        json_text.try_cast("bigint"),
        F.when(as_double % 1 == 0, as_double.try_cast("bigint")),
    )


def is_text(variant: ColumnOrName) -> Column:
    """Return true if the value is a JSON string."""
    return F.schema_of_variant(variant).eqNullSafe("STRING")
