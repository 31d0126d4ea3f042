"""Near-duplicate detection with SimHash (Charikar, 2002), using an exact, tiled Hamming-distance search.

Flipping a bit changes the popcount of its bit field by one, so the sum of per-field popcount differences is a lower
bound on the Hamming distance between two fingerprints. Spark groups fingerprints into tiles by the popcounts of their
32-bit halves and joins only the tiles within the radius. Each task then prunes further using the popcounts of the
16-bit quarters. The remaining candidates, about one pair in eleven at radius 4, are compared with XOR and popcount.
There are no false negatives, but the comparison cost is quadratic in the number of distinct fingerprints.

Exact duplicates share a fingerprint and are compared once. Tasks emit a spanning forest rather than all matching pairs.
"""

from collections.abc import Iterator
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.llm.arrays import run_bounds
from porchlight.llm.components import connected_components, union_sets
from porchlight.llm.corpus import (
    deduplicate_by_key,
    get_unique_doc_texts,
    staged,
    materialize_with_cleanup,
    without,
)
from porchlight.llm.texts import as_bytes, map_texts
from porchlight.operators.frames import lookup_join, estimate_task_count

HASH_SEED = 42
TILE_ROWS = 32_768
# Batch sizes per NumPy call, for comparing pairs and for counting shingle hash bits.
_PAIRS_PER_BLOCK = 1 << 17
_SHINGLES_PER_BLOCK = 1 << 15


def simhash(text: Column | str, shingle: int = 4) -> Column:
    """Compute a text's 64-bit fingerprint. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace and A-Z are lowercased. A shingle is ``shingle`` words joined by spaces, and
    every occurrence counts. A text with fewer words is a single shingle; a null or blank text has fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("shingle must be positive")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_fingerprint(text, shingle) for text in as_bytes(texts)), "<i8"
            )
        )

    return map_texts(compute_fingerprints, "bigint", text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, radius: int = 4, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per document: ``doc_id``, its :func:`simhash` as a signed ``fingerprint``, and ``component_id``, the
    smallest id in its group. Null and empty texts have fingerprint 0 and are linked like any other. Null and duplicate
    ids are handled as in :func:`deduplicate_by_key`, and empty input returns no rows. Long texts are not truncated.
    """
    fingerprints = staged(
        get_unique_doc_texts(docs).select(
            "doc_id", simhash("text", shingle).alias("fingerprint")
        )
    )
    return group_fingerprints(fingerprints, radius, tile_rows)


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_near_duplicate_groups` group, with all its columns."""
    return without(
        deduplicate_by_key(docs),
        find_near_duplicate_groups(docs, shingle, radius).filter(
            "doc_id != component_id"
        ),
    )


def group_fingerprints(
    fingerprints: DataFrame, radius: int = 4, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Group precomputed fingerprints as in :func:`find_near_duplicate_groups`.

    Expects one ``fingerprint`` per ``doc_id``, with no nulls in either column.
    """
    if not 0 <= radius <= 64:
        raise ValueError("radius must lie between 0 and 64")

    def compute_components() -> DataFrame:
        nodes = staged(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        tile_pairs = _build_tile_pairs(nodes, radius, tile_rows)
        edges = tile_pairs.mapInArrow(
            lambda batches: _iter_spanning_edges(batches, radius), "a bigint, b bigint"
        )
        nodes_with_roots = nodes.join(connected_components(edges), "node", "left")
        return nodes_with_roots.selectExpr(
            "fingerprint", "coalesce(root, node) AS component_id"
        )

    components = materialize_with_cleanup(fingerprints.sparkSession, compute_components)
    return lookup_join(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def _fingerprint(text: bytes, shingle: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words)))))
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for block in batched(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), _SHINGLES_PER_BLOCK
    ):
        bits = np.unpackbits(np.fromiter(block, "<u8", len(block)).view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        n_shingles += len(block)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _build_tile_pairs(nodes: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Return each unordered pair of tiles with popcounts within ``radius``, as array columns ``home`` and ``guest``."""
    popcounts = nodes.selectExpr(
        "*",
        "bit_count(shiftrightunsigned(fingerprint, 32)) AS high",
        "bit_count(fingerprint & 4294967295) AS low",
    )
    # There are at most 33 x 33 popcount cells, each split into tiles of about tile_rows rows or fewer.
    cells = F.broadcast(
        staged(
            popcounts.groupBy("high", "low").agg(
                F.expr(f"ceil(count(*) / {tile_rows}) AS parts")
            )
        )
    )
    salted = popcounts.join(cells, ["high", "low"]).withColumn(
        "part", F.expr("pmod(xxhash64(fingerprint), parts)")
    )
    tile_keys = ["high", "low", "part"]
    tiles = salted.groupBy(*tile_keys).agg(
        F.collect_list(F.struct("fingerprint", "node")).alias("home")
    )

    max_offset = min(radius, 32)
    neighbour_offsets = [
        f"named_struct('up', {high_offset}, 'across', {low_offset})"
        for high_offset in range(max_offset + 1)
        for low_offset in range(-max_offset, max_offset + 1)
        if high_offset + abs(low_offset) <= radius
        and (high_offset, low_offset) >= (0, 0)
    ]
    shifted_tiles = tiles.selectExpr(
        "*", f"inline(array({', '.join(neighbour_offsets)}))"
    ).selectExpr(
        "high + up AS high",
        "low + across AS low",
        "IF(up = 0 AND across = 0, part, 0) AS first_part",
        "home AS guest",
    )
    replicated_tiles = shifted_tiles.join(cells, ["high", "low"]).selectExpr(
        "high", "low", "explode(sequence(first_part, parts - 1)) AS part", "guest"
    )
    n_partitions = estimate_task_count(replicated_tiles)
    tile_pairs = replicated_tiles.repartition(n_partitions, *tile_keys).join(
        tiles.repartition(n_partitions, *tile_keys).hint("merge"), tile_keys
    )
    return tile_pairs.select("home", "guest")


def _iter_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["home"], batch["guest"], strict=True):
            members = pa.concat_arrays([left.values, right.values])
            nodes = members.field("node").to_numpy()
            roots = nodes[
                _find_component_roots(
                    members.field("fingerprint").to_numpy().view(np.uint64),
                    len(left),
                    radius,
                )
            ]
            if (is_non_root := roots != nodes).any():
                yield pa.record_batch(
                    {"a": nodes[is_non_root], "b": roots[is_non_root]}
                )


def _find_component_roots(
    fingerprints: np.ndarray, split: int, radius: int
) -> np.ndarray:
    """Return each fingerprint's component root, linking ``[:split]`` to ``[split:]`` where within ``radius`` bits."""
    popcounts = (
        np.bitwise_count(fingerprints.view(np.uint16)).view(np.int8).reshape(-1, 4)
    )
    cells = popcounts.view(np.int32)[:, 0]
    left_idx = np.argsort(cells[:split])
    right_idx = split + np.argsort(cells[split:])
    left_bounds = run_bounds(cells[left_idx])
    right_bounds = run_bounds(cells[right_idx])
    popcount_diffs = (
        popcounts[left_idx[left_bounds[:-1]], None]
        - popcounts[right_idx[right_bounds[:-1]]]
    )
    within_radius = np.abs(popcount_diffs).sum(axis=2) <= radius
    right_sizes = np.diff(right_bounds)

    roots = np.arange(len(fingerprints))
    for cell in np.flatnonzero(within_radius.any(axis=1)):
        candidates = right_idx[np.repeat(within_radius[cell], right_sizes)]
        candidate_fingerprints = fingerprints[candidates]
        block_rows = max(_PAIRS_PER_BLOCK // len(candidates), 1)
        for start in range(left_bounds[cell], left_bounds[cell + 1], block_rows):
            block = left_idx[start : min(start + block_rows, left_bounds[cell + 1])]
            matches = np.flatnonzero(
                np.bitwise_count(fingerprints[block, None] ^ candidate_fingerprints)
                <= radius
            )
            if len(matches):
                union_sets(
                    roots,
                    block[matches // len(candidates)],
                    candidates[matches % len(candidates)],
                )
    return roots
