"""Byte-level BPE tokenization using speculative greedy matching and verification.

A token sequence is the BPE encoding of a word if and only if BPE would leave every adjacent pair unchanged. A cheap
greedy longest match therefore generates candidate tokens, all adjacent pairs are verified at once, and only words
with an invalid pair fall back to iterative merging. Each distinct word in a batch of texts is encoded once.

No merge can cross a position that no vocabulary token spans. These positions split a word into segments that are
vectorized together, so a text without whitespace does not need a full pass for every merge rule.

Internal token indices follow creation order: the 256 bytes, then one per merge, then the added tokens.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.functions.columns import ColumnOrName, as_column
from slicewise.llm.batches import (
    batch_column,
    binary_array,
    sizes_to_offsets,
    build_list_array,
    offsets_to_parent_indices,
    build_struct_array,
    text_bytes,
    sanitize_text,
)
from slicewise.sources.storage import read_json

# Pre-tokenization pattern that byte-level tokenizers use to split text into words.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, which the tokenizers library does not recognize and splits as symbols.
_NEWER_CODE_POINTS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7
10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6
187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81
1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER = f"[{''.join(regex.sub('[0-9A-F]+', lambda match: chr(int(match[0], 16)), _NEWER_CODE_POINTS).split())}]"
_WORD_PATTERN_WITHOUT_NEWER = "(?V1)" + regex.sub(
    r"\\p\{.\}", rf"[\g<0>--{_NEWER}]", WORD_PATTERN
)

_N_BYTES = 256
_NO_MERGE = np.iinfo(np.int32).max


def _byte_to_unicode_table() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next unused code point from 256."""
    substitutes = map(chr, range(_N_BYTES, 2 * _N_BYTES))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(_N_BYTES))
    ]


def _check_supported(config: Mapping[str, Any]) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    options += (
        token.get(name)
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, affixes, dropout or stripping."
        )


class Merges:
    """BPE merge rules, where token ``256 + i`` is the result of merging ``pairs[i]``."""

    def __init__(self, pairs: Sequence[tuple[int, int]]):
        self._left, self._right = np.array(
            [(0, 0)] * _N_BYTES + list(pairs), np.int64
        ).T.copy()
        self._pairs = pd.Index((self._left << 32 | self._right)[_N_BYTES:])

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self._pairs.get_indexer(left << 32 | right)
        return np.where(rank < 0, _NO_MERGE, rank + _N_BYTES)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the token pairs that BPE would reproduce from their concatenated bytes.

        Merges adjacent to the boundary are undone in reverse order. A pair is incompatible if a rule spanning the
        boundary would have applied before the merge that was just undone. Ties go to the leftmost position.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE)
        while len(pending):
            has_conflict = self._merged(left, right) < rank_limit
            is_compatible[pending[has_conflict]] = False
            unresolved = np.flatnonzero(
                ~has_conflict & (np.maximum(left, right) >= _N_BYTES)
            )
            pending = pending[unresolved]
            left = left[unresolved]
            right = right[unresolved]
            undo_left = left > right
            rank_limit = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def apply(
        self, data: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run exact BPE, vectorized across words. Return tokens and their word ids, ordered within each word."""
        tokens = data.astype(np.int64)
        finished = [np.empty((2, 0), np.int64)]
        while len(tokens):
            is_start = np.diff(word_ids, prepend=-1) != 0
            merged = np.append(
                np.where(
                    is_start[1:], _NO_MERGE, self._merged(tokens[:-1], tokens[1:])
                ),
                _NO_MERGE,
            )
            best_merge = np.minimum.reduceat(merged, np.flatnonzero(is_start))[
                np.cumsum(is_start) - 1
            ]
            is_active = best_merge != _NO_MERGE
            finished.append(np.stack([tokens[~is_active], word_ids[~is_active]]))
            positions = np.flatnonzero(is_active & (merged == best_merge))
            # Merge positions overlap in a run of identical tokens, so merge every other one, starting from the left.
            run_start = np.maximum.accumulate(
                np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
            )
            positions = positions[(positions - run_start) % 2 == 0]
            tokens[positions] = merged[positions]
            is_active[positions + 1] = False
            tokens = tokens[is_active]
            word_ids = word_ids[is_active]
        return tuple(np.hstack(finished))


class Trie:
    """Prefix tree over token byte sequences. The first 256 nodes are the single bytes."""

    def __init__(self, tokens: Mapping[bytes, int]):
        prefixes = sorted(
            {
                token_bytes[:length]
                for token_bytes in tokens
                for length in range(2, len(token_bytes) + 1)
            }
        )
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                [bytes([byte]) for byte in range(_N_BYTES)] + prefixes
            )
        }
        self._steps = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes], np.int64
        )
        self._tokens = np.array([tokens.get(prefix, -1) for prefix in nodes])

    def longest_matches(
        self, data: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token at each byte offset, bounded by ``stop``, and its exclusive end offset."""
        longest = data.astype(np.int64)
        ends = np.arange(len(data)) + 1
        start = np.arange(len(data))
        node = longest.copy()
        length = 1
        while len(start):
            transition = self._steps.get_indexer(
                node << 8 | data.take(start + length, mode="clip")
            )
            active = np.flatnonzero((transition >= 0) & (start + length < stop[start]))
            start = start[active]
            node = transition[active] + _N_BYTES
            length = length + 1
            terminal = np.flatnonzero(self._tokens[node] >= 0)
            longest[start[terminal]], ends[start[terminal]] = (
                self._tokens[node[terminal]],
                start[terminal] + length,
            )
        return longest, ends


def _greedy_token_starts(
    match_ends: np.ndarray, is_segment_start: np.ndarray
) -> np.ndarray:
    """Return the token start offsets under greedy longest matching, vectorized across segments."""
    is_token_start = np.append(is_segment_start, True)
    cursor = np.flatnonzero(is_segment_start)
    while len(cursor := match_ends[cursor][~is_token_start[match_ends[cursor]]]):
        is_token_start[cursor] = True
    return np.flatnonzero(is_token_start[:-1])


class Tokenizer:
    """Byte-level BPE tokenizer built from a config in the ``tokenizers`` library's JSON format."""

    def __init__(self, config: Mapping[str, Any]):
        _check_supported(config)
        token_index = {name: byte for byte, name in enumerate(_byte_to_unicode_table())}
        token_bytes = [bytes([byte]) for byte in range(_N_BYTES)]
        merge_pairs = []
        for rule in config["model"]["merges"]:
            left, right = rule.split(" ") if isinstance(rule, str) else rule
            if (
                left not in token_index
                or right not in token_index
                or left + right in token_index
            ):
                raise ValueError(
                    f"Each merge must make a new token of earlier ones, which {rule} does not."
                )
            token_index[left + right] = len(token_bytes)
            merge_pairs.append((token_index[left], token_index[right]))
            token_bytes.append(
                token_bytes[token_index[left]] + token_bytes[token_index[right]]
            )
        self.merges = Merges(merge_pairs)

        # A token that BPE does not produce from its own bytes is unreachable and must not become a candidate.
        data, offsets = text_bytes(pa.array(token_bytes))
        tokens, source_tokens = self.merges.apply(
            data, offsets_to_parent_indices(offsets)
        )
        reachable = {
            token_bytes[token]: token
            for token in tokens[tokens == source_tokens].tolist()
        }
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        self.trie = Trie(
            reachable
            | {
                name.encode(): token
                for token, name in enumerate(added, len(token_bytes))
            }
        )
        self._added = f"({'|'.join(map(regex.escape, sorted(added, key=len, reverse=True))) or '(?!)'})"
        self._ids = np.array(
            [*map(config["model"]["vocab"].__getitem__, token_index), *added.values()],
            np.int32,
        )
        bytes_by_id = dict(
            zip(self._ids.tolist(), [*token_bytes, *map(str.encode, added)])
        )
        self._spellings = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Tokenizer:
        """Load a vocabulary file from any file system that Spark supports."""
        return cls(read_json(spark, path))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(words)
        byte_word_ids = offsets_to_parent_indices(offsets)
        positions = np.arange(len(data))
        longest, match_ends = self.trie.longest_matches(
            data, offsets[byte_word_ids + 1]
        )
        is_segment_start = (
            np.maximum.accumulate(np.append(0, match_ends))[:-1] == positions
        )
        starts = _greedy_token_starts(match_ends, is_segment_start)
        candidates = longest[starts]
        word_ids = byte_word_ids[starts]

        pairs = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        needs_fallback = np.zeros(len(words), bool)
        needs_fallback[
            word_ids[
                pairs[~self.merges.compatible(candidates[pairs], candidates[pairs + 1])]
            ]
        ] = True
        fallback_mask = needs_fallback[byte_word_ids]
        verified_mask = ~needs_fallback[word_ids]

        segment_start = np.maximum.accumulate(positions * is_segment_start)
        exact, exact_starts = self.merges.apply(
            data[fallback_mask], segment_start[fallback_mask]
        )
        tokens = np.append(candidates[verified_mask], exact)
        starts = np.append(starts[verified_mask], exact_starts)
        order = np.argsort(starts, kind="stable")
        return build_list_array(
            self._ids[tokens[order]], np.searchsorted(starts[order], offsets)
        )

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        added_re, word_re, compat_re = map(
            regex.compile, (self._added, WORD_PATTERN, _WORD_PATTERN_WITHOUT_NEWER)
        )
        words, offsets = [], [0]
        for text, has_newer in zip(
            texts.to_pylist(), pc.match_substring_regex(texts, _NEWER).to_pylist()
        ):
            for index, segment in enumerate(added_re.split(text)):
                words += (
                    [segment]
                    if index % 2
                    else (compat_re if has_newer else word_re).findall(segment)
                )
            offsets.append(len(words))
        distinct = pa.array(words, pa.string()).dictionary_encode()
        encoded = self._encode_words(distinct.dictionary).take(distinct.indices)
        return build_list_array(encoded.values, encoded.offsets.to_numpy()[offsets])

    def _decode_lists(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        data, offsets = text_bytes(
            self._spellings.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        return binary_array(
            data,
            offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
        )

    def _encode_and_decode(self, texts: pa.Array) -> pa.Array:
        ids = self._encode_texts(texts)
        return build_struct_array(
            token_ids=ids, n_tokens=ids.value_lengths(), decoded=self._decode_lists(ids)
        )

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return ``token_ids``, ``n_tokens`` and the text ``decoded`` from those ids, in a single Python UDF call."""
        schema = "struct<token_ids array<int>, n_tokens bigint, decoded string>"
        return batch_column(self._encode_and_decode, sanitize_text(text), schema)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as token ids. Null or empty text yields an empty array, and added tokens map to their own ids."""
        return batch_column(self._encode_texts, sanitize_text(text), "array<int>")

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text. Null and unknown ids are skipped, and a truncated character becomes U+FFFD."""
        return F.make_valid_utf8(
            batch_column(self._decode_lists, as_column(ids), "binary").cast("string")
        )


def default_tokenizer(spark: SparkSession, directory: str | None = None) -> Tokenizer:
    """Load ``byte_bpe_50k.json`` from ``folder``, or else from the local folder that ``TOKENIZER_DIR`` names."""
    if directory is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json."
        )
    directory = directory or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return Tokenizer.load(spark, f"{directory}/byte_bpe_50k.json")


def tokenize(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. Text is never truncated, and null text yields no tokens."""
    return docs.withColumn("token_ids", tokenizer.encode(text)).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )
