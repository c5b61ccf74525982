"""Detect benchmark contamination in training texts with an Aho-Corasick automaton.

Questions and answers are normalized to lowercase words, and every sliding window of words (n-gram) becomes a pattern.
Texts are normalized the same way and scanned once, regardless of the number of patterns. Matches are then mapped back
to offsets in the original text, so detection is insensitive to case, punctuation and whitespace.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.llm.batches import (
    batch_column,
    group_values_by_row,
    build_struct_array,
    sanitize_text,
    with_struct_fields,
)
from slicewise.llm.words import ALPHANUMERIC_TABLE, Words, split_normalized_words
from slicewise.sources.storage import checkpoint

# An automaton uses about 500 bytes of memory per byte of benchmark text, in every Python worker.
MAX_AUTOMATON_TEXT_BYTES = 1 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WINDOWS_PER_CHUNK = 1000
_PASSAGES_SCHEMA = (
    "array<struct<first_word bigint, n_words bigint, start bigint, end bigint>>"
)
_MATCHES_SCHEMA = (
    f"struct<n_words bigint, passages {_PASSAGES_SCHEMA}, item_ids array<string>>"
)


def _chunk_benchmark_texts(
    benchmark: DataFrame, item_id: str, item_texts: Sequence[str], window_words: int
) -> DataFrame:
    """Split long texts into chunks to bound row size, with just enough overlap to preserve every window."""
    words = F.explode(
        F.array(
            *(
                F.regexp_extract_all(sanitize_text(name), F.lit(_WORD_PATTERN), 0)
                for name in item_texts
            )
        )
    )
    n_windows = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    chunks = F.transform(
        F.sequence(F.lit(1), n_windows, F.lit(_WINDOWS_PER_CHUNK)),
        lambda start: F.array_join(
            F.slice("words", start, _WINDOWS_PER_CHUNK + window_words - 1), " "
        ),
    )
    tokenized = benchmark.select(
        F.col(item_id).cast("string").alias("item_id"), words.alias("words")
    )
    return tokenized.select("item_id", F.explode(chunks).alias("text")).distinct()


def _split_benchmark_by_size(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively bisect the benchmark by hash until each shard fits in ``max_bytes`` or is a single chunk."""
    n_items, n_bytes = items.agg(
        F.count("*"), F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    if n_items <= 1 or n_bytes <= max_bytes:
        yield items
    else:
        in_upper_half = (
            F.xxhash64(F.lit(depth), F.isnull("item_id"), "item_id", "text") >= 0
        )
        yield from _split_benchmark_by_size(
            items.filter(in_upper_half), max_bytes, depth + 1
        )
        yield from _split_benchmark_by_size(
            items.filter(~in_upper_half), max_bytes, depth + 1
        )


def _broadcast_automaton(items: DataFrame, window_words: int) -> Broadcast:
    """Build and broadcast the automaton for a size-bounded shard, with each pattern's word count and item ids."""
    ids_by_window = defaultdict(set)
    for item_id, text in items.collect():
        words = split_normalized_words(text)
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            ids_by_window[b" ".join(words[start : start + length])].add(item_id)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, window in enumerate(ids_by_window):
        automaton.add_word(f" {window.decode('latin-1')} ", pattern_id)
    automaton.make_automaton()
    lengths = np.array([window.count(b" ") + 1 for window in ids_by_window], np.int64)
    item_ids = [tuple(ids - {None}) for ids in ids_by_window.values()]
    return items.sparkSession.sparkContext.broadcast((automaton, lengths, item_ids))


def _merge_passages(words: Words, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    """Merge overlapping word ranges and group them by text."""
    start, stop = np.sort(start), np.sort(stop)
    is_passage_start = np.ones(len(start), bool)
    is_passage_start[1:] = start[1:] >= stop[:-1]
    start = start[is_passage_start]
    stop = stop[np.roll(is_passage_start, -1)]
    return group_values_by_row(
        build_struct_array(**words.locate(start, stop)),
        words.text_of(start),
        len(words.counts),
    )


def _scan(shared: Broadcast, rows: pa.StructArray) -> pa.Array:
    """Scan texts with the broadcast automaton and merge the matches into their prior passages and item ids."""
    automaton, lengths, ids_by_pattern = shared.value
    texts, prior_passages, prior_item_ids = rows.flatten()
    words = Words.of(texts, ALPHANUMERIC_TABLE)
    matches = (
        automaton.iter(f" {words.joined.decode('latin-1')}") if ids_by_pattern else ()
    )
    ends, pattern_ids = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )
    stop = np.searchsorted(words.starts, ends)
    start = stop - lengths[pattern_ids]
    row_indices = words.text_of(stop - 1)
    is_within_text = start >= words.bounds[row_indices]

    item_ids = [set(ids or ()) for ids in prior_item_ids.to_pylist()]
    for row, pattern_id in set(
        zip(row_indices[is_within_text].tolist(), pattern_ids[is_within_text].tolist())
    ):
        item_ids[row].update(ids_by_pattern[pattern_id])
    prior = prior_passages.flatten()
    prior_start = (
        words.bounds[pc.list_parent_indices(prior_passages).to_numpy()]
        + prior.field("first_word").to_numpy()
    )
    prior_stop = prior_start + prior.field("n_words").to_numpy()
    return build_struct_array(
        n_words=words.counts,
        passages=_merge_passages(
            words,
            np.append(start[is_within_text], prior_start),
            np.append(stop[is_within_text], prior_stop),
        ),
        item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
    )


def _find_matches(text: Column, prior: Column, shared: Broadcast) -> Column:
    udf_input = F.struct(
        text.alias("text"),
        prior["passages"].alias("passages"),
        prior["item_ids"].alias("item_ids"),
    )
    return batch_column(partial(_scan, shared), udf_input, _MATCHES_SCHEMA)


def _scan_benchmark_part(
    texts: DataFrame, shard: DataFrame, window_words: int
) -> DataFrame:
    """Scan texts against one benchmark shard and return one row of matches per distinct matching text."""
    automaton_broadcast = _broadcast_automaton(shard, window_words)
    matches = _find_matches(
        F.col("text"), F.lit(None).cast(_MATCHES_SCHEMA), automaton_broadcast
    )
    scanned = texts.select(F.sha2("text", 256).alias("digest"), matches.alias("found"))
    hits = checkpoint(
        scanned.filter("size(found.passages) > 0").dropDuplicates(["digest"])
    )
    automaton_broadcast.unpersist()
    return hits


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window_words: int = 10,
    max_automaton_text_bytes: int = MAX_AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add ``n_words``, the ``passages`` matched by benchmark windows, and their sorted source ``item_ids``.

    Each column in ``item_texts``, such as a question or an answer, is windowed separately. A value shorter than
    ``window_words`` forms a single window. Null and empty texts have no words in either input. Duplicate items count
    once, and items with a null id match passages but are omitted from ``item_ids``. An empty benchmark matches nothing.

    The benchmark's size is checked before it is broadcast. If it exceeds ``max_automaton_text_bytes``, it is
    sharded, and the matches from one scan per shard are joined to produce the same result.
    """
    items = _chunk_benchmark_texts(benchmark, item_id, item_texts, window_words)
    *prior_shards, last_shard = _split_benchmark_by_size(
        items, max_automaton_text_bytes
    )
    rows = docs
    prior = F.lit(None).cast(_MATCHES_SCHEMA)
    if prior_shards:
        texts = docs.select(sanitize_text(text).alias("text"))
        hits = reduce(
            DataFrame.union,
            (
                _scan_benchmark_part(texts, shard, window_words)
                for shard in prior_shards
            ),
        )
        agg_exprs = [
            F.flatten(F.collect_list(f"found.{name}")).alias(name)
            for name in ("passages", "item_ids")
        ]
        hits_by_text = (
            hits.groupBy("digest")
            .agg(F.struct("digest", *agg_exprs).alias("passages"))
            .drop("digest")
        )
        prior = F.col("passages")
        rows = docs.drop("passages").join(
            hits_by_text, F.sha2(sanitize_text(text), 256) == prior["digest"], "left"
        )
    return with_struct_fields(
        rows,
        _find_matches(
            sanitize_text(text), prior, _broadcast_automaton(last_shard, window_words)
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Drop rows in which :func:`find_benchmark_passages` finds a match, preserving all columns."""
    rows = docs.select(F.col(text).alias("text"), F.struct("*").alias("row"))
    return (
        find_benchmark_passages(rows, benchmark, **options)
        .filter("size(passages) = 0")
        .select("row.*")
    )
