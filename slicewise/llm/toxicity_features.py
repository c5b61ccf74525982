"""Dense feature extraction for toxicity classification."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slicewise.llm.batches import (
    sizes_to_offsets,
    group_values_by_row,
    offsets_to_parent_indices,
    reduce_segments,
)

# Common English insults, profanity and violent terms. Other languages and local slang are learned from labels.
SEED_LEXICONS = {
    "insults": "clown coward creep cretin disgusting dumb fool freak idiot idiots imbecile jerk loser losers moron "
    "morons pathetic scum stupid trash ugly useless worthless",
    "profanity": "arse ass asshole bastard bitch bullshit crap damn dick fuck fucking piss shit",
    "threats": "beat destroy hate hurt kill murder punch shoot stab strangle",
}
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself youre u ur du dich dir dein deine tu toi vous votre tú usted eres"

STEM_MARKER = "-"
_STEM_LENGTH = 5
_PROXIMITY_WINDOW_WORDS = 5
# Densities take the maximum over sliding windows of this many words, so abuse is not diluted in long texts.
_CHUNK_WORDS = 500
_EDGE_PUNCTUATION = string.punctuation.replace("$", "").replace("@", "") + "¡¿«»“”„‘’…"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*#._]+\pL|^[015@$]\pL\pL|" + "|".join(
    3 * letter for letter in string.ascii_lowercase
)

FEATURES = (
    "log_words",
    *(f"{name}_density" for name in SEED_LEXICONS),
    "seed_count",
    *(
        f"{name}_{measure}"
        for name in ("word", "stem")
        for measure in ("density", "strongest", "runner_up")
    ),
    "second_person_rate",
    "second_person_closeness",
    "addressed_density",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_abuse_count",
)


def _deobfuscate(word: str) -> str:
    """Normalize obfuscated spellings such as ``1d!ot``, ``i.d.i.o.t`` and ``idiooot`` to the same word."""
    return re.sub(
        r"(.)\1\1+", r"\1", re.sub(r"[\W_]", "", word.translate(_LEETSPEAK_TABLE))
    )


def _to_float_array(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).astype(float)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of a text batch: ``codes`` index into ``written`` (raw) and ``words`` (normalized)."""

    bounds: np.ndarray
    codes: np.ndarray
    written: pa.Array
    words: pa.Array
    is_disguised: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Split texts on whitespace, then strip punctuation from, lowercase and deobfuscate each distinct token."""
        token_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
        tokens = token_lists.flatten().cast(pa.string()).dictionary_encode()
        words = pc.replace_substring(
            pc.utf8_lower(pc.utf8_trim(tokens.dictionary, _EDGE_PUNCTUATION)), "'", ""
        )
        is_obfuscated = pc.match_substring_regex(words, _OBFUSCATION_PATTERN)
        deobfuscated = pa.array(
            map(_deobfuscate, words.filter(is_obfuscated).to_pylist()), pa.string()
        )
        words = pc.replace_with_mask(words, is_obfuscated, deobfuscated)
        offsets = sizes_to_offsets(token_lists.value_lengths().to_numpy())
        return cls(
            offsets, tokens.indices.to_numpy(), tokens.dictionary, words, is_obfuscated
        )

    @property
    def stems(self) -> pa.Array:
        """The prefix of each word, with a marker appended to avoid collisions with whole words."""
        return pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(self.words, 0, _STEM_LENGTH), STEM_MARKER, ""
        )

    def among(self, words: str) -> np.ndarray:
        """Return 1 for each token in the space-separated ``words``, and 0 otherwise."""
        return _to_float_array(pc.is_in(self.words, pa.array(words.split())))[
            self.codes
        ]


def distinct_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct words and stems of each text."""
    tokens = Tokens.of(texts)
    terms = pa.concat_arrays([tokens.words, tokens.stems]).dictionary_encode()
    term_ids = terms.indices.to_numpy().reshape(2, -1)[:, tokens.codes]
    pairs = np.sort((offsets_to_parent_indices(tokens.bounds) << 32 | term_ids).ravel())
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return group_values_by_row(
        terms.dictionary.take(pairs & 0xFFFFFFFF), pairs >> 32, len(texts)
    )


def _second_person_proximity(
    is_second_person: np.ndarray, positions: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Return the inverse distance to the nearest second-person word in the same text at ``positions``, else 0."""
    second_person_idx = np.flatnonzero(is_second_person)
    proximity = np.zeros(len(row_idx))
    for offset in (-1, 0) if len(second_person_idx) else ():
        nearest = second_person_idx.take(
            np.searchsorted(second_person_idx, positions) + offset, mode="clip"
        )
        inverse_distance = (row_idx[nearest] == row_idx[positions]) / np.maximum(
            abs(nearest - positions), 1
        )
        proximity[positions] = np.maximum(proximity[positions], inverse_distance)
    return proximity


def dense_features(
    texts: pa.Array, terms: pa.Array, weights: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Compute :data:`FEATURES`. ``weights`` has one row per learned term, and ``folds`` selects a column per text."""
    tokens = Tokens.of(texts)
    row_idx = offsets_to_parent_indices(tokens.bounds)
    n_words = np.diff(tokens.bounds)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return reduce_segments(np.add, values, tokens.bounds)

    def max_per_text(values: np.ndarray) -> np.ndarray:
        return reduce_segments(np.maximum, values, tokens.bounds)

    def max_density(values: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(values)
        stops = np.searchsorted(
            positions,
            np.minimum(positions + _CHUNK_WORDS, tokens.bounds[row_idx[positions] + 1]),
        )
        window_bounds = np.column_stack([np.arange(len(positions)), stops]).ravel()
        window_sums = np.add.reduceat(np.append(values[positions], 0), window_bounds)[
            ::2
        ]
        max_sums = reduce_segments(
            np.maximum, window_sums, np.searchsorted(positions, tokens.bounds)
        )
        return max_sums / np.minimum(n_words, _CHUNK_WORDS)

    def rate_per_text(vocab_values: pa.Array) -> np.ndarray:
        return sum_per_text(_to_float_array(vocab_values)[tokens.codes]) / n_words

    seed_hits = {name: tokens.among(words) for name, words in SEED_LEXICONS.items()}
    abuse_scores = sum(seed_hits.values())
    features = {
        f"{name}_density": max_density(hits) for name, hits in seed_hits.items()
    }
    features |= {"log_words": np.log(n_words), "seed_count": sum_per_text(abuse_scores)}
    for name, forms in (("word", tokens.words), ("stem", tokens.stems)):
        term_ids = pc.index_in(forms, terms).fill_null(-1).to_numpy()[tokens.codes]
        matched_idx = np.flatnonzero(term_ids >= 0)
        token_weights = np.zeros(len(term_ids))
        token_weights[matched_idx] = weights[
            term_ids[matched_idx], folds[row_idx[matched_idx]]
        ]
        max_weights = max_per_text(token_weights)
        top_term_ids = max_per_text(
            np.where(token_weights == max_weights[row_idx], term_ids, -1)
        )
        features[f"{name}_density"] = max_density(token_weights**2)
        features[f"{name}_strongest"] = max_weights
        features[f"{name}_runner_up"] = max_per_text(
            token_weights * (term_ids != top_term_ids[row_idx])
        )
        abuse_scores = np.maximum(abuse_scores, token_weights)

    is_second_person = tokens.among(SECOND_PERSON)
    proximity = _second_person_proximity(
        is_second_person, np.flatnonzero(abuse_scores), row_idx
    )
    trimmed = pc.utf8_trim(tokens.written, _EDGE_PUNCTUATION)
    features |= {
        "second_person_rate": sum_per_text(is_second_person) / n_words,
        "second_person_closeness": max_per_text(abuse_scores * proximity),
        "addressed_density": max_density(
            abuse_scores * (proximity >= 1 / _PROXIMITY_WINDOW_WORDS)
        ),
        "capitals_rate": rate_per_text(pc.utf8_is_upper(tokens.written)),
        "punctuation_rate": rate_per_text(
            pc.subtract(pc.utf8_length(tokens.written), pc.utf8_length(trimmed))
        ),
        "exclamation_rate": rate_per_text(pc.ends_with(tokens.written, "!")),
        "obfuscation_rate": rate_per_text(tokens.is_disguised),
        "obfuscated_abuse_count": sum_per_text(
            abuse_scores * _to_float_array(tokens.is_disguised)[tokens.codes]
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])
