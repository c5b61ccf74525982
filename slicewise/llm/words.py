"""Tokenize texts into words, tracking each word's offset in the source text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slicewise.llm.batches import binary_array, code_points_between, text_bytes

SPACE = ord(" ")

# Translation tables that normalize word bytes and map delimiters to a space. Both lowercase only ASCII letters.
WHITESPACE_SPLIT_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively from 0 across the batch.

    ``joined`` holds the normalized words, each followed by one space, and ``starts`` holds their offsets in it.
    ``bounds`` gives each text's range of word indices. ``word_origins`` and ``text_origins`` are byte offsets into
    ``source``.
    """

    joined: bytes
    starts: np.ndarray
    bounds: np.ndarray
    source: np.ndarray
    word_origins: np.ndarray
    text_origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Tokenize ``texts`` using a byte translation table."""
        source, text_offsets = text_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        normalized = np.frombuffer(
            source.tobytes().translate(translation_table), np.uint8
        )
        in_word = normalized != SPACE
        prev_in_word = np.roll(in_word, 1)
        joined = normalized[in_word | prev_in_word]
        starts = np.concatenate([[0], np.flatnonzero(joined == SPACE) + 1])
        word_offsets = np.flatnonzero(in_word & ~prev_in_word)
        return cls(
            joined.tobytes(),
            starts,
            np.searchsorted(word_offsets, text_offsets),
            source,
            word_offsets,
            text_offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def as_array(self) -> pa.Array:
        """Return all words as an Arrow array, each with its trailing space."""
        return binary_array(self.joined, self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def locate(self, first: np.ndarray, stop: np.ndarray) -> dict[str, np.ndarray]:
        """Locate word spans within their texts: ``first_word``, ``n_words`` and code point ``start`` and ``end``."""
        text_indices = self.text_of(first)
        end_offsets = (
            self.word_origins[stop - 1] + self.starts[stop] - self.starts[stop - 1] - 1
        )
        byte_spans = np.stack([self.word_origins[first], end_offsets])
        start, end = code_points_between(
            self.source, self.text_origins[text_indices], byte_spans
        )
        return {
            "first_word": first - self.bounds[text_indices],
            "n_words": stop - first,
            "start": start,
            "end": end,
        }


def split_normalized_words(text: str) -> list[bytes]:
    """Split one short text into normalized words using :data:`ALPHANUMERIC_TABLE`."""
    return text.encode().translate(ALPHANUMERIC_TABLE).split()
