"""Per-tile set similarity kernels: source-target intersection counts and MinHash sort keys.

Sets are Arrow lists of 64-bit basket hashes. Baskets shared by many pairs in the tile are counted with a dense matrix
multiplication, which is much cheaper than enumerating those pairs. The remaining baskets are counted pair by pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of MinHashes per band. The first few determine the sort order; the rest only matter for near-duplicates.
BAND_HASHES = 8

_MATRIX_CELLS_PER_CHUNK = 1 << 20
# Baskets shared by more than this fraction of pairs become dense matrix columns, up to the column limit.
_DENSE_SHARE, _DENSE_COLUMNS = 1 / 500, 1024
_NUM_GROUPS = 256


def minhash_keys(
    sets: pa.Array, tie_breakers: np.ndarray, band: int, seed: int
) -> np.ndarray:
    """Return a binary sort key per set, such that sets sharing more of the band's MinHashes sort closer together."""
    baskets = pc.list_flatten(sets).to_numpy().view(np.uint64)
    lengths = pc.list_value_length(sets).to_numpy()
    multipliers = np.random.default_rng([seed % (1 << 64), band]).integers(
        1 << 63, size=BAND_HASHES, dtype=np.uint64
    )
    minhashes = [
        np.minimum.reduceat(
            baskets * (2 * multiplier + 1), np.cumsum(lengths) - lengths
        )
        for multiplier in multipliers
    ]
    keys = np.column_stack([*minhashes, tie_breakers.view(np.uint64)]).astype(">u8")
    return keys.view(f"S{8 * (BAND_HASHES + 1)}").ravel()


def top_k_overlaps(
    sources: pa.Table,
    targets: pa.Table,
    k: int,
    min_overlap: int,
    with_ties: bool = False,
) -> pa.Table:
    """Return each source's top ``k`` targets by intersection size, as ``(source, target, score)`` rows.

    Both inputs have the columns ``(member, baskets)``. By default, self-matches are excluded and ties go to the earlier
    target row. If ``with_ties`` is true, all targets tied with the ``k``-th are kept and self-matches are allowed.
    """
    results = [np.zeros((3, 0), np.int64)]
    self_indices = (
        pc.index_in(sources["member"], targets["member"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    num_groups = max(_NUM_GROUPS, 2 * k)
    width = (len(targets) // num_groups + 1) * num_groups
    tie_break_bias = np.linspace(0.5, 0, width, dtype=np.float32)
    for row_offset, scores in _iter_intersection_counts(
        sources["baskets"], targets["baskets"], width
    ):
        if not with_ties:
            scores[
                np.arange(len(scores)),
                self_indices[row_offset : row_offset + len(scores)],
            ] = 0
            scores += tie_break_bias
        # The k-th largest column-group maximum is a cheap lower bound on the row's k-th largest score.
        lower_bound = np.partition(
            scores.reshape(len(scores), -1, num_groups).max(axis=1), -k
        )[:, -k]
        rows, columns = np.divmod(
            np.flatnonzero(scores >= np.maximum(lower_bound, min_overlap)[:, None]),
            width,
        )
        overlaps = scores[rows, columns].astype(np.int64)
        order = np.argsort(sort_keys := (rows << 32) - overlaps, kind="stable")
        global_ranks = (
            np.searchsorted(sort_keys[order], sort_keys[order])
            if with_ties
            else np.arange(len(rows))
        )
        top_indices = order[global_ranks - np.searchsorted(rows, rows) < k]
        results.append(
            np.stack(
                [
                    row_offset + rows[top_indices],
                    columns[top_indices],
                    overlaps[top_indices],
                ]
            )
        )
    rows, columns, overlaps = np.concatenate(results, axis=1)
    pairs = {
        "source": sources["member"].take(rows),
        "target": targets["member"].take(columns),
    }
    return pa.table(pairs | {"score": overlaps})


def _flatten_sets(sets: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.repeat(np.arange(len(sets)), pc.list_value_length(sets).to_numpy()),
        pc.list_flatten(sets).to_numpy(),
    )


def _iter_intersection_counts(
    sources: pa.ChunkedArray, targets: pa.ChunkedArray, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(row_offset, scores)`` chunks of the source-by-target intersection matrix, padded to ``width`` columns."""
    (rows, source_baskets), (columns, target_baskets) = _flatten_sets(
        sources
    ), _flatten_sets(targets)
    baskets, codes = np.unique(
        np.concatenate([source_baskets, target_baskets]), return_inverse=True
    )
    source_baskets, target_baskets = (
        codes[: len(source_baskets)],
        codes[len(source_baskets) :],
    )
    target_counts = np.bincount(target_baskets, minlength=len(baskets))
    pair_counts = np.bincount(source_baskets, minlength=len(baskets)) * target_counts
    dense_baskets = np.argsort(-pair_counts)[:_DENSE_COLUMNS]
    dense_baskets = dense_baskets[
        pair_counts[dense_baskets] > _DENSE_SHARE * len(sources) * len(targets)
    ]
    dense_index = np.full(len(baskets), -1)
    dense_index[dense_baskets] = np.arange(len(dense_baskets))
    target_matrix = np.zeros((len(dense_baskets) + 1, width), np.float32)
    target_matrix[dense_index[target_baskets], columns] = 1
    target_matrix[-1] = 0
    posting_offsets = np.cumsum(target_counts) - target_counts
    postings = columns[np.argsort(target_baskets, kind="stable")]

    chunk_size = max(_MATRIX_CELLS_PER_CHUNK // width, 1)
    for row_offset in range(0, len(sources), chunk_size):
        chunk = slice(*np.searchsorted(rows, [row_offset, row_offset + chunk_size]))
        source_matrix = np.zeros(
            (min(chunk_size, len(sources) - row_offset), len(target_matrix)), np.float32
        )
        source_matrix[rows[chunk] - row_offset, dense_index[source_baskets[chunk]]] = 1
        scores = source_matrix @ target_matrix
        lengths = np.where(
            dense_index[source_baskets[chunk]] < 0,
            target_counts[source_baskets[chunk]],
            0,
        )
        posting_indices = np.repeat(
            posting_offsets[source_baskets[chunk]] - (np.cumsum(lengths) - lengths),
            lengths,
        ) + np.arange(lengths.sum())
        np.add.at(
            scores.ravel(),
            np.repeat(rows[chunk] - row_offset, lengths) * width
            + postings[posting_indices],
            np.float32(1),
        )
        yield row_offset, scores
