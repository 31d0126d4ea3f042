"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a fixed list of landmarks.

A word is represented by its subsequences of :data:`ORDER` characters, each weighted by :data:`DECAY` for every
character skipped in its shortest occurrence. A landmark is represented by its contiguous subsequences only.

The kernel is normalized by the landmark alone, so it measures how much of the landmark a word contains. An inserted
character incurs only a small decay, while a deletion or substitution removes whole subsequences. Cosine similarity
would penalize both equally and could not distinguish an obfuscated insult from a harmless word with similar spelling.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa

from porchlight.llm.arrays import (
    HASH_MULTIPLIER,
    concat_ranges,
    bounds_to_row_indices,
    run_bounds,
)
from porchlight.llm.texts import to_code_points, to_padded_code_points

ORDER = 3
DECAY = 0.97
# Subsequences that skip more characters than this are ignored, which keeps the cost linear in word length.
MAX_SKIPS = 1
# The kernel is raised to this power so that many weak matches do not add up to a strong one.
DEGREE = 8
_KEY_BITS = 22
_SKIP_BITS = MAX_SKIPS.bit_length()
_WORDS_PER_BLOCK = 1024


def subsequence_vectors(
    code_points: np.ndarray, bounds: np.ndarray, max_skips: int
) -> tuple[np.ndarray, ...]:
    """Return the strings' sparse feature vectors in COO format: string index, subsequence hash and weight."""
    string_idx = bounds_to_row_indices(bounds)
    remaining = bounds[string_idx + 1] - np.arange(len(code_points))
    shifted = [
        np.roll(code_points, -offset).astype(np.uint64)
        for offset in range(ORDER + max_skips)
    ]
    entries = []
    for offsets in combinations(range(1, ORDER + max_skips), ORDER - 1):
        hashes = shifted[0] * HASH_MULTIPLIER
        for offset in offsets:
            hashes = (hashes + shifted[offset]) * HASH_MULTIPLIER
        keys = string_idx << _KEY_BITS | (hashes >> np.uint64(64 - _KEY_BITS)).view(
            np.int64
        )
        entries.append(
            (keys << _SKIP_BITS | offsets[-1] + 1 - ORDER)[remaining > offsets[-1]]
        )
    entries = np.sort(np.concatenate(entries))

    min_skip_entries = entries[run_bounds(entries >> _SKIP_BITS)[:-1]]
    keys = min_skip_entries >> _SKIP_BITS
    weights = (DECAY ** np.arange(max_skips + 1))[
        min_skip_entries & (1 << _SKIP_BITS) - 1
    ]
    return keys >> _KEY_BITS, keys & (1 << _KEY_BITS) - 1, weights


class LandmarkIndex:
    """Inverted index from subsequences to landmark strings.

    Spaces mark word boundaries: ``" dolt "`` is a whole word and ``" dolt"`` is a stem.
    """

    def __init__(self, landmarks: list[str]):
        self._count = len(landmarks)
        self._vectors = landmark_idx, keys, _ = subsequence_vectors(
            *to_code_points(pa.array(landmarks, pa.string())), 0
        )
        order = np.argsort(keys)
        self._owners, self._sizes = landmark_idx[order], np.bincount(
            landmark_idx, minlength=self._count
        )
        key_gaps = np.diff(keys[order], prepend=-1, append=1 << _KEY_BITS)
        self._bounds = np.repeat(np.arange(len(key_gaps), dtype=np.int32), key_gaps)

    def _products(
        self, row_idx: np.ndarray, keys: np.ndarray, weights: np.ndarray, rows: int
    ) -> np.ndarray:
        starts = self._bounds[keys]
        counts = self._bounds[keys + 1] - starts
        matched = np.flatnonzero(counts)
        landmark_entries = concat_ranges(starts[matched], counts[matched])
        query_entries = np.repeat(matched, counts[matched])
        flat_idx = row_idx[query_entries] * self._count + self._owners[landmark_entries]
        return np.bincount(
            flat_idx, weights[query_entries], rows * self._count
        ).reshape(rows, self._count)

    def kernel_blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in blocks of rows."""
        for start in range(0, len(words), _WORDS_PER_BLOCK):
            block = words[start : start + _WORDS_PER_BLOCK]
            vectors = subsequence_vectors(*to_padded_code_points(block), MAX_SKIPS)
            yield _integer_power(
                self._products(*vectors, len(block)) / self._sizes, DEGREE
            )

    def kernel(self, words: list[str]) -> np.ndarray:
        return np.concatenate(
            [
                np.zeros((0, self._count)),
                *self.kernel_blocks(pa.array(words, pa.string())),
            ]
        )

    def nystroem_map(self) -> np.ndarray:
        """Return the inverse square root of the landmark kernel matrix, which maps kernel rows to features."""
        cosines = self._products(*self._vectors, self._count) / np.sqrt(
            np.outer(self._sizes, self._sizes)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(cosines**DEGREE)
        return eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )


def _integer_power(values: np.ndarray, power: int) -> np.ndarray:
    """Raise to a positive integer power by repeated squaring, which is much faster than ``np.power``."""
    if power == 1:
        return values
    even_power = _integer_power(values * values, power // 2)
    return even_power * values if power % 2 else even_power
