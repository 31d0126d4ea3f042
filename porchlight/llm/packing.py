"""Pack documents into training sequences with best-fit decreasing bin packing and conflict constraints.

A sequence should not contain duplicate content or be dominated by one source, so two pieces conflict when they share a
duplicate cluster or a source. Open bins are sorted by remaining capacity, and each tracks its sources and clusters in
two bitmasks. Pieces are processed longest first, and each goes to the tightest bin that fits it without a conflict.

Pieces are hash-partitioned by id into shards of bounded size, which are packed independently. This spreads a large
source or cluster evenly across shards, so its pieces can share bins with non-conflicting ones.
"""

from bisect import bisect_left, insort
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.llm.corpus import deduplicate_by_key, staged
from porchlight.llm.tokenizing import token_count
from porchlight.operators.frames import in_tiles

PIECES_PER_SHARD = 4096
_PLACEMENT_SCHEMA = (
    "doc_id bigint, piece int, token_start bigint, n_tokens int, source string, cluster string, "
    "bin_id bigint, bin_offset int"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    source: str | None = "source",
    cluster: str | None = None,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack documents with :func:`pack_items`, sizing each by its token count plus one end-of-document token.

    ``source`` names the source column. Pass ``None`` to disable the source constraint, which is necessary for a corpus
    with only one or two sources. ``cluster`` names a column of duplicate-cluster ids; by default, identical texts form
    a cluster. A null or empty text counts as just the end token. Null and duplicate ids are handled as in
    :func:`deduplicate_by_key`.

    The best-fit search is limited to a shard of about ``shard_pieces`` pieces. A value above the total piece count
    gives a single shard.
    """
    source_col = F.col(source) if source else F.lit(None).cast("string")
    cluster_col = F.col(cluster) if cluster else F.md5(F.coalesce("text", F.lit("")))
    unique_docs = deduplicate_by_key(
        docs.select(
            "doc_id", "text", source_col.alias("source"), cluster_col.alias("cluster")
        )
    )
    n_tokens = token_count(docs.sparkSession, "text", tokenizer_path) + 1
    return pack_items(
        staged(
            unique_docs.select(
                "doc_id", n_tokens.alias("n_tokens"), "source", "cluster"
            )
        ),
        capacity,
        shard_pieces,
    )


def pack_items(
    items: DataFrame, capacity: int = 2048, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Pack items (``doc_id``, ``n_tokens``, ``source``, ``cluster``) into bins of ``capacity`` tokens.

    An item longer than a bin is split into full-size pieces and a remainder; nothing is truncated. No bin contains two
    pieces from the same source or cluster. A null source or cluster never conflicts, and items with a null id or no
    tokens are dropped. Duplicate rows are separate items, size ties are broken by id, and empty input returns no rows.

    Returns one row per piece: ``doc_id``, its ``piece`` number, ``token_start`` in the document, ``n_tokens``,
    ``source``, ``cluster``, and its ``bin_id`` and ``bin_offset``. Bin ids are unique but not consecutive.
    """
    if capacity < 1 or shard_pieces < 1:
        raise ValueError("capacity and shard_pieces must be positive")
    valid_items = items.selectExpr(
        "bigint(doc_id) AS doc_id",
        "bigint(n_tokens) AS size",
        "string(source) AS source",
        "string(cluster) AS cluster",
    ).filter("doc_id IS NOT NULL AND size > 0")
    exploded = valid_items.selectExpr(
        "*", f"posexplode(sequence(0L, size - 1, {capacity}L)) AS (piece, token_start)"
    )
    pieces = exploded.selectExpr(
        "doc_id",
        "piece",
        "token_start",
        f"int(least(size - token_start, {capacity})) AS n_tokens",
        "source",
        "cluster",
    )
    n_shards = max(ceil(pieces.count() / shard_pieces), 1)
    sharded = pieces.withColumn(
        "tile", F.expr(f"int(pmod(xxhash64(doc_id, piece), {n_shards}))")
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "piece", "source", "cluster")
        ]
        shard = shard.sort_by([("n_tokens", "descending"), *tie_breakers])
        sizes = shard["n_tokens"].to_pylist()
        bins, offsets = best_fit(
            sizes,
            _assign_conflict_bits(shard["source"]),
            _assign_conflict_bits(shard["cluster"]),
            capacity,
        )
        bin_ids = np.array(bins, np.int64) + (shard["tile"][0].as_py() << 32)
        placements = shard.drop_columns("tile").append_column(
            "bin_id", pa.array(bin_ids)
        )
        return placements.append_column("bin_offset", pa.array(offsets, pa.int32()))

    return in_tiles(sharded, n_shards).applyInArrow(pack_shard, _PLACEMENT_SCHEMA)


def best_fit(
    sizes: list[int], sources: list[int], clusters: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Return each item's bin and offset. Sources and clusters are bitmasks; ties go to the earliest-opened bin."""
    open_bins: list[tuple[int, int, int, int]] = []
    bins, offsets, n_bins = [], [], 0
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, source_mask, cluster_mask = open_bins[i]
            if not (source_mask & source or cluster_mask & cluster):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_id = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        bins.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_id,
                    source_mask | source,
                    cluster_mask | cluster,
                ),
            )
    return bins, offsets


def _assign_conflict_bits(values: pa.ChunkedArray) -> list[int]:
    """Assign a bit to each value that repeats within the shard. Unique and null values cannot conflict and map to 0."""
    counts = pc.value_counts(values.drop_null())
    repeated = counts.field("values").filter(pc.greater(counts.field("counts"), 1))
    return [
        0 if bit is None else 1 << bit
        for bit in pc.index_in(values, value_set=repeated).to_pylist()
    ]
