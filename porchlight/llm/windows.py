"""Tokenize texts into sentences of *windows*: single words, plus multi-word spans that may spell a known word.

An insult can be obfuscated with spaces and punctuation as easily as with extra letters, so a span of words becomes an
additional window when it has the same first and last letter as a known word, contains all its letters, and is at most
slightly longer. A span may cover any number of words and cross sentence boundaries, so splitting cannot hide a match.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from porchlight.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_bounds,
    concat_ranges,
    reduce_rows,
    row_sums,
)
from porchlight.llm.texts import (
    WHITESPACE,
    Words,
    as_list,
    to_code_points,
    letters_only,
    split_words,
)

# Text without punctuation is split into sentences of this many words.
SENTENCE_WORDS = 32
# Longer tokens are treated as unspaced text, in which any letter may start or end a window.
MAX_WORD_LENGTH = 40
# Maximum number of extra letters in a span, in addition to any number of spaces and punctuation marks.
EXTRA_LETTERS = 1

_LONG_TOKEN_PATTERN = re.compile(f"[^{WHITESPACE}]{{{MAX_WORD_LENGTH + 1},}}")
_SHAPE_BITS = 18


def tokenize_sentences(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the texts' words, normalized to lowercase letters, and their sentence boundaries."""
    tokens = split_words(texts)
    if (
        is_unspaced := pc.utf8_length(tokens.vocabulary).to_numpy() > MAX_WORD_LENGTH
    ).any():
        has_long_token = row_sums(is_unspaced[tokens.codes], tokens.bounds) > 0
        spaced_texts = [
            _LONG_TOKEN_PATTERN.sub(lambda match: " ".join(match[0]), text)
            for text in as_list(texts.filter(has_long_token))
        ]
        tokens = split_words(
            pc.replace_with_mask(
                texts, has_long_token, pa.array(spaced_texts, texts.type)
            )
        )
    is_sentence_end = pc.match_substring_regex(
        tokens.vocabulary, r"[.!?]\PL*$"
    ).to_numpy(zero_copy_only=False)
    normalized_vocabulary = letters_only(tokens.vocabulary)
    has_letters = pc.binary_length(normalized_vocabulary).to_numpy()[tokens.codes] > 0
    words = tokens.respelled(normalized_vocabulary)
    ends = np.union1d(
        lengths_to_bounds(has_letters)[1:][is_sentence_end[tokens.codes]], words.bounds
    )
    chunk_counts = -(-np.diff(ends) // SENTENCE_WORDS)
    starts = np.repeat(ends[:-1], chunk_counts) + SENTENCE_WORDS * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return words, np.append(starts, ends[-1])


class WindowExtractor:
    """Extract windows from texts for a fixed list of known words."""

    def __init__(self, known_words: list[str]):
        features = _compute_word_features(pa.array(known_words, pa.string()))
        first, last, length, letter_mask = (
            np.repeat(feature, EXTRA_LETTERS + 1) for feature in features
        )
        length += np.arange(len(length)) % (EXTRA_LETTERS + 1)
        order = np.argsort(slots := _slots(first, last, length))
        self._shapes = [
            feature[order] for feature in (first, last, length, letter_mask)
        ]
        self._counts = np.bincount(slots, minlength=1 << _SHAPE_BITS).astype(np.int16)
        self._starts = lengths_to_bounds(self._counts)
        self._longest = length.max(initial=0)

    def windows(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Apply :func:`tokenize_sentences` and insert each span that may spell a known word before its first word."""
        words, sentence_bounds = tokenize_sentences(texts)
        starts, counts = self._runs(words)
        if not len(starts):
            return words, sentence_bounds
        span_words = pa.ListArray.from_arrays(
            lengths_to_bounds(counts),
            words.vocabulary.take(words.codes[concat_ranges(starts, counts)]),
        )
        vocabulary = pa.concat_arrays(
            [
                words.vocabulary,
                pc.binary_join(span_words, pa.scalar("", words.vocabulary.type)),
            ]
        )
        codes = np.insert(
            words.codes, starts, len(words.vocabulary) + np.arange(len(starts))
        )
        bounds, sentence_bounds = (
            offsets + np.searchsorted(np.sort(starts), offsets)
            for offsets in (words.bounds, sentence_bounds)
        )
        return Words(vocabulary, codes, bounds).respelled(vocabulary), sentence_bounds

    def _runs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and word count of each matching span. Each iteration extends all spans by one word."""
        first, last, length, letter_mask = (
            feature[words.codes] for feature in _compute_word_features(words.vocabulary)
        )
        # Give each text's first word an over-limit length, so that spans never cross into the next text.
        length_increments = np.append(length, 0)
        length_increments[words.bounds] = self._longest + 1
        ends = np.arange(len(length))
        matches = [np.zeros((2, 0), np.int64)]
        span_first = first
        span_length = length
        span_mask = letter_mask
        for word_count in range(2, self._longest + 1):
            span_length = span_length + length_increments[ends + 1]
            active = np.flatnonzero(span_length <= self._longest)
            ends = ends[active] + 1
            span_first = span_first[active]
            span_length = span_length[active]
            span_mask = span_mask[active] | letter_mask[ends]
            match_indices = self._fitting(
                span_first, last[ends], span_length, span_mask
            )
            matches.append(
                np.stack(
                    [
                        ends[match_indices] + 1 - word_count,
                        np.full(len(match_indices), word_count),
                    ]
                )
            )
        return tuple(np.concatenate(matches, axis=1))

    def _fitting(self, *features: np.ndarray) -> np.ndarray:
        slots = _slots(*features[:3])
        span_indices = np.flatnonzero(self._counts[slots])
        counts = self._counts[slots[span_indices]]
        span_indices, shape_indices = np.repeat(span_indices, counts), concat_ranges(
            self._starts[slots[span_indices]], counts
        )
        *span_features, span_mask = (feature[span_indices] for feature in features)
        *known_features, required_mask = (
            feature[shape_indices] for feature in self._shapes
        )
        return np.unique(
            span_indices[
                np.equal(span_features, known_features).all(axis=0)
                & (span_mask & required_mask == required_mask)
            ]
        )


def _compute_word_features(words: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each word's first letter, last letter, length, and a 64-bit mask of its letters."""
    code_points, bounds = to_code_points(words)
    letter_mask = reduce_rows(
        np.bitwise_or, np.uint64(1) << (code_points % 61).astype(np.uint64), bounds
    )
    code_points = np.append(code_points, 0).astype(np.int64)
    return (
        code_points[bounds[:-1]],
        code_points[bounds[1:] - 1],
        np.diff(bounds),
        letter_mask,
    )


def _slots(first: np.ndarray, last: np.ndarray, length: np.ndarray) -> np.ndarray:
    return (
        (first << 32 | last << 8 | length).view(np.uint64) * HASH_MULTIPLIER
        >> np.uint64(64 - _SHAPE_BITS)
    ).view(np.int64)
