"""Mine hard negatives for one tile by scoring a block of candidates along the spanning tree of a block of anchors.

By Cauchy-Schwarz, a candidate's scores at two anchors differ by at most their distance times the candidate's norm. A
child therefore inherits its parent's score intervals, widened according to the edge length, and computes inner products
only for candidates whose interval overlaps one of its score windows. Those intervals collapse to the exact score; the
others keep widening.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each dtype and the magnitude up to which its integer addition and multiplication are exact, narrowest first.
_EXACT_INTEGER_LIMITS = (
    (np.float32, 2.0**24),
    (np.float64, 2.0**53),
    (np.int64, 2.0**60),
)
# Widen every bound by this factor to allow for rounding error in square roots.
_ROUNDING_TOLERANCE = 1 + 1e-9


class VectorBlock(NamedTuple):
    """Rows sorted by ``ids``, with dictionary-encoded ``labels`` and integer ``vectors``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class AnchorResult(NamedTuple):
    """One anchor's top candidate row indices and scores per window, and the number of candidates it scored."""

    anchor: int
    found: list[tuple[np.ndarray, np.ndarray]]
    rescored: int


def minimum_spanning_tree(vectors: np.ndarray) -> list[list[int]]:
    """Return each row's children in a minimum spanning tree rooted at row 0 (Prim), largest subtree first."""
    points = vectors.astype(np.float64)
    squared_norms = np.einsum("ij,ij->i", points, points)
    distances = squared_norms[:, None] + squared_norms - 2 * points @ points.T
    min_distances = np.full(len(points), np.inf)
    parents = np.zeros(len(points), int)
    visit_order = [0]
    unvisited = np.ones(len(points), bool)
    while len(visit_order) < len(points):
        current = visit_order[-1]
        unvisited[current], min_distances[current] = False, np.inf
        is_closer = unvisited & (distances[current] < min_distances)
        min_distances[is_closer], parents[is_closer] = (
            distances[current, is_closer],
            current,
        )
        visit_order.append(int(min_distances.argmin()))

    subtree_sizes = np.ones(len(points), int)
    children = [[] for _ in points]
    for row in reversed(visit_order[1:]):
        subtree_sizes[parents[row]] += subtree_sizes[row]
        children[parents[row]].append(row)
    return [sorted(rows, key=lambda row: -subtree_sizes[row]) for rows in children]


def search_anchors(
    anchors: VectorBlock,
    windows: list[list[tuple]],
    candidates: VectorBlock,
    k: int,
    alike: bool,
) -> Iterator[AnchorResult]:
    """Yield each anchor's top ``k`` candidates within each of its ``(min_score, max_score)`` windows.

    Candidates must have the anchor's label if ``alike`` is true, and a different label otherwise. The anchor itself is
    excluded. The largest subtree is visited last, so intervals are held for only O(log n) anchors at a time.
    """
    candidate_norms, anchor_norms = (
        np.linalg.norm(block.vectors, axis=1) for block in (candidates, anchors)
    )
    dtype = _select_exact_dtype(
        candidate_norms.max() * anchor_norms.max() * _ROUNDING_TOLERANCE
    )
    anchor_vectors = anchors.vectors.astype(dtype)
    candidate_vectors = candidates.vectors.astype(dtype)

    def max_score_delta(distance: float) -> np.ndarray:
        return (distance * _ROUNDING_TOLERANCE * candidate_norms).astype(np.int64)

    children = minimum_spanning_tree(anchors.vectors)
    max_abs_scores = max_score_delta(anchor_norms.max())
    stack = [(0, 0, -max_abs_scores, max_abs_scores)]
    while stack:
        anchor, parent, low, high = stack.pop()
        slack = max_score_delta(
            np.linalg.norm(anchors.vectors[anchor] - anchors.vectors[parent])
        )
        low, high = np.maximum(low - slack, -max_abs_scores), np.minimum(
            high + slack, max_abs_scores
        )
        eligible = ((candidates.labels == anchors.labels[anchor]) == alike) & (
            candidates.ids != anchors.ids[anchor]
        )
        overlap_masks = [
            _overlaps_window(low, high, eligible, *window, k)
            for window in windows[anchor]
        ]
        rows = np.flatnonzero(np.any(overlap_masks, axis=0))
        low[rows] = high[rows] = scores = (
            candidate_vectors.take(rows, axis=0) @ anchor_vectors[anchor]
        ).astype(np.int64)
        top_k_per_window = [
            _top_k_in_window(scores, *window, k) for window in windows[anchor]
        ]
        yield AnchorResult(
            anchor,
            [(rows[top_k], scores[top_k]) for top_k in top_k_per_window],
            len(rows),
        )
        stack += [(child, anchor, low, high) for child in children[anchor]]


def _select_exact_dtype(max_score: float) -> type:
    for dtype, limit in _EXACT_INTEGER_LIMITS:
        if max_score < limit:
            return dtype
    raise OverflowError("inner products would not fit in 64 bits; use a smaller scale")


def _overlaps_window(
    low: np.ndarray,
    high: np.ndarray,
    eligible: np.ndarray,
    min_score: int,
    max_score: int,
    k: int,
):
    """Return a mask of the eligible candidates whose score interval overlaps the window.

    If at least ``k`` intervals lie entirely inside it, ``min_score`` is raised to their k-th largest lower bound.
    """
    contained_lows = low[eligible & (low >= min_score) & (high <= max_score)]
    if len(contained_lows) >= k:
        min_score = np.partition(contained_lows, -k)[-k]
    return eligible & (high >= min_score) & (low <= max_score)


def _top_k_in_window(
    scores: np.ndarray, min_score: int, max_score: int, k: int
) -> np.ndarray:
    indices = np.flatnonzero((scores >= min_score) & (scores <= max_score))
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def search_tile(tile: pa.Table, k: int, alike: bool) -> pa.Table:
    """Run :func:`search_anchors` on a tile of ``(id, label, vector, windows)`` rows. Rows with windows are anchors."""
    tile = tile.sort_by("id").combine_chunks()
    labels = pc.dictionary_encode(tile["label"].chunk(0)).indices.to_numpy()
    block = VectorBlock(
        tile["id"].to_numpy(), labels, _pad_vectors(tile["vector"].chunk(0))
    )
    is_anchor = tile["windows"].is_valid().to_numpy()
    anchors, candidates = (
        VectorBlock(*(column[mask] for column in block))
        for mask in (is_anchor, ~is_anchor)
    )
    windows = tile["windows"].drop_null().to_pylist()

    parts = [np.zeros((5, 0), np.int64)]
    if len(anchors.ids) and len(candidates.ids):
        score_ranges = [
            [(window["least"], window["most"]) for window in anchor_windows]
            for anchor_windows in windows
        ]
        for result in search_anchors(anchors, score_ranges, candidates, k, alike):
            for window, (top_rows, scores) in zip(
                windows[result.anchor], result.found, strict=True
            ):
                query_fields = (
                    anchors.ids[result.anchor],
                    window["positive_id"],
                    window["positive_score"],
                )
                parts.append(
                    np.stack(
                        np.broadcast_arrays(
                            *query_fields, candidates.ids[top_rows], scores
                        )
                    )
                )
    return pa.table(
        list(np.concatenate(parts, axis=1)),
        ["anchor_id", "positive_id", "positive_score", "id", "score"],
    )


def _pad_vectors(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
