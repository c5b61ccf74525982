"""Helpers for building small test corpora."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from slicewise.sources.tables import create_df_from_rows

EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "same", "same", "É é ß 😀   \x00 K ſ"]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return create_df_from_rows(spark, enumerate(texts), "doc_id bigint, text string")


def write_table(data_dir: Path, name: str, **columns: pa.Array | Sequence) -> str:
    """Write a Parquet table to a data directory and return the directory path."""
    pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_documents(data_dir: Path, texts: Sequence[str | None]) -> str:
    """Write texts as the documents table of a data directory, with sequential IDs starting at 0."""
    ids = pa.array(range(len(texts)), pa.int64())
    return write_table(
        data_dir, "documents", doc_id=ids, text=pa.array(texts, pa.string())
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, sorted by the first column."""
    return df.toArrow().sort_by(df.columns[0]).to_pylist()


def generate_random_texts(
    fragments: Sequence[str], n_texts: int, max_fragments: int, seed: int = 0
) -> list[str]:
    """Concatenate random fragments into texts to exercise edge cases at fragment boundaries."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(n_texts)
    ]


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate synthetic words; shorter words repeat more often."""
    syllables = "ba de fi go hu ja ke li mo nu pa re si to vu".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def digest(values: Iterable) -> str:
    """Return the SHA-256 hex digest of the comma-joined values."""
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()
