"""Licence notice detection using a positional inverted index.

Words are weighted by their inverse document frequency (IDF) across the templates, and the rarest words of each
required phrase are indexed with their positions. The indexed words in a text determine its candidate templates.
Their postings are intersected by relative position, and only the remaining positions go through phrase verification
and scoring. Since every indexed word is required, the index introduces no false negatives.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from slicewise.llm.batches import (
    batch_column,
    sizes_to_offsets,
    group_values_by_row,
    offsets_to_parent_indices,
    build_struct_array,
    sanitize_text,
    with_struct_fields,
)
from slicewise.llm.license_notices import MARKERS, NOTICES
from slicewise.llm.words import ALPHANUMERIC_TABLE, Words, split_normalized_words

_POSTINGS_PER_PHRASE = 2
_UNKNOWN_WORD_ID = -1
_MATCHES_SCHEMA = """struct<n_words bigint, licenses array<struct<label string, is_marker boolean, score double,
    first_word bigint, n_words bigint, start bigint, end bigint>>>"""


def _find_nearest_positions(positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the nearest of the sorted ``positions`` for each target, or a distant sentinel if there are none."""
    padded = np.concatenate([[-(1 << 60)], positions, [1 << 60]])
    right = np.searchsorted(padded, targets)
    return np.where(
        padded[right] - targets < targets - padded[right - 1],
        padded[right],
        padded[right - 1],
    )


@dataclass(frozen=True)
class Template:
    """A notice encoded as word ids and weights. Required phrases and their positions are sorted rarest word first."""

    label: str
    words: np.ndarray
    weights: np.ndarray
    phrases: list[np.ndarray]

    @property
    def postings(self) -> list[int]:
        """The positions of the indexed words, starting with the rarest."""
        return [
            position
            for phrase in self.phrases
            for position in phrase[:_POSTINGS_PER_PHRASE]
        ]

    def intersect(
        self, positions_by_word: Mapping[int, np.ndarray], slack: int
    ) -> np.ndarray:
        """Return the template starts for which every indexed word is within ``slack`` of its expected position."""
        anchor, *others = self.postings
        starts = positions_by_word[self.words[anchor]] - anchor
        for position in others:
            starts = starts[
                abs(
                    _find_nearest_positions(
                        positions_by_word[self.words[position]] - position, starts
                    )
                    - starts
                )
                <= slack
            ]
        return starts

    def verify(
        self,
        word_ids: np.ndarray,
        positions_by_word: Mapping[int, np.ndarray],
        starts: np.ndarray,
        slack: int,
    ) -> np.ndarray:
        """Keep the starts where all required phrases match exactly, the first in place and the rest within ``slack``.

        Returns three rows: the starts, and the positions of each match's first and last required words.
        """
        shifts = []
        for phrase in self.phrases:
            exact_starts = positions_by_word[self.words[phrase[0]]] - phrase[0]
            exact_starts = exact_starts[
                (word_ids[exact_starts[:, None] + phrase] == self.words[phrase]).all(
                    axis=1
                )
            ]
            shifts.append(_find_nearest_positions(exact_starts, starts))
        first = np.min(
            [shift + phrase.min() for shift, phrase in zip(shifts, self.phrases)],
            axis=0,
        )
        last = np.max(
            [shift + phrase.max() for shift, phrase in zip(shifts, self.phrases)],
            axis=0,
        )
        distances = abs(np.array(shifts) - starts)
        return np.stack([starts, first, last])[
            :, (distances.max(axis=0) <= slack) & (distances[0] == 0)
        ]

    def score(self, word_ids: np.ndarray, starts: np.ndarray, slack: int) -> np.ndarray:
        """Return the weighted fraction of template words found within ``slack`` of their expected positions."""
        expected = starts[:, None] + np.arange(len(self.words))
        missing = np.ones(expected.shape, bool)
        for shift in range(-slack, slack + 1):
            missing &= word_ids[expected + shift] != self.words
        return 1 - missing @ self.weights / self.weights.sum()


class LicenseIndex:
    """An index of (label, template text) pairs, keyed by their rarest words. Brackets mark required phrases.

    Words may be offset by up to ``slack`` positions to tolerate insertions and deletions. A match must score
    at least ``min_score``.
    """

    def __init__(
        self,
        notices: Sequence[tuple[str, str]] = NOTICES,
        markers: Sequence[tuple[str, str]] = MARKERS,
        slack: int = 4,
        min_score: float = 0.6,
    ):
        self.slack = slack
        self.min_score = min_score
        self._n_markers = len(markers)
        definitions = [*markers, *notices]
        doc_freq = Counter(
            word
            for _, text in definitions
            for word in dict.fromkeys(split_normalized_words(text))
        )
        word_to_id = {word: word_id for word_id, word in enumerate(doc_freq)}
        idf = np.log1p(len(definitions) / np.array(list(doc_freq.values())))
        self._vocabulary = pa.array(
            [word + b" " for word in word_to_id], pa.large_binary()
        )
        self.templates = [
            self._template(label, text, word_to_id, idf) for label, text in definitions
        ]
        self._is_indexed = np.zeros(len(word_to_id) + 1, bool)
        self._led_by = defaultdict(list)
        for template_id, template in enumerate(self.templates):
            indexed_words = template.words[template.postings]
            self._is_indexed[indexed_words] = True
            self._led_by[indexed_words[0]].append(template_id)

    @staticmethod
    def _template(
        label: str, text: str, word_to_id: Mapping[bytes, int], idf: np.ndarray
    ) -> Template:
        segments = [
            split_normalized_words(segment) for segment in re.split(r"[\[\]]", text)
        ]
        offsets = sizes_to_offsets(list(map(len, segments)))
        phrases = [
            np.arange(start, stop)
            for start, stop in zip(offsets[1::2], offsets[2::2])
            if start < stop
        ]
        if not phrases:
            raise ValueError(f"The wording of {label} needs a key phrase in brackets.")
        word_ids = np.array(
            [word_to_id[word] for segment in segments for word in segment]
        )
        rarest_first = [
            phrase[np.argsort(-idf[word_ids[phrase]], kind="stable")]
            for phrase in phrases
        ]
        return Template(
            label,
            word_ids,
            idf[word_ids],
            sorted(rarest_first, key=lambda phrase: -idf[word_ids[phrase[0]]]),
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count and its matches, sorted by start position."""
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        # Pad between texts so that no match can span two of them.
        padding = (
            max((len(template.words) for template in self.templates), default=0)
            + self.slack
        )
        padded_positions = np.arange(words.bounds[-1]) + padding * (
            offsets_to_parent_indices(words.bounds) + 1
        )
        word_ids = np.full(
            words.bounds[-1] + padding * (len(texts) + 1), _UNKNOWN_WORD_ID, np.int32
        )
        word_ids[padded_positions] = (
            pc.index_in(words.as_array(), self._vocabulary)
            .fill_null(_UNKNOWN_WORD_ID)
            .to_numpy()
        )

        hits = np.flatnonzero(self._is_indexed[word_ids])
        positions_by_word = defaultdict(
            lambda: hits[:0],
            {
                word_id: hits[word_ids[hits] == word_id]
                for word_id in np.unique(word_ids[hits])
            },
        )
        match_blocks = [np.empty((3, 0), np.int64)]
        scores = [np.empty(0)]
        for template_id in [
            template_id
            for word_id in positions_by_word
            for template_id in self._led_by.get(word_id, ())
        ]:
            template = self.templates[template_id]
            starts, first, last = template.verify(
                word_ids,
                positions_by_word,
                template.intersect(positions_by_word, self.slack),
                self.slack,
            )
            score = template.score(word_ids, starts, self.slack)
            match_blocks.append(
                np.stack([np.full(len(first), template_id), first, last])[
                    :, score >= self.min_score
                ]
            )
            scores.append(score[score >= self.min_score])

        order = np.lexsort(np.hstack(match_blocks)[:2])
        template_id, first, last = np.hstack(match_blocks)[:, order]
        first = np.searchsorted(padded_positions, first)
        last = np.searchsorted(padded_positions, last)
        matches = build_struct_array(
            label=pa.array(
                [template.label for template in self.templates], pa.string()
            ).take(template_id),
            is_marker=template_id < self._n_markers,
            score=np.concatenate(scores)[order],
            **words.locate(first, last + 1),
        )
        return build_struct_array(
            n_words=words.counts,
            licenses=group_values_by_row(matches, words.text_of(first), len(texts)),
        )


def find_licenses(
    docs: DataFrame, text_col: str = "text", index: LicenseIndex | None = None
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all marker and notice matches with their labels and scores.

    A match spans its first to last required word. Matches may overlap, for example a marker inside a notice,
    and those with the same start are sorted in template order. Null and empty texts have no matches.
    """
    return with_struct_fields(
        docs,
        batch_column(
            (index or LicenseIndex()).scan, sanitize_text(text_col), _MATCHES_SCHEMA
        ),
    )
