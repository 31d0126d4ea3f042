"""Exact hard negative mining for contrastive training, pruned with bounds from a spanning tree over the anchors.

A useful negative scores close to a positive, but not so close that it is likely a mislabelled positive. Each
anchor-positive pair therefore has a score *window*, and its negatives are the top rows of other labels within it.

Anchor blocks are paired with candidate blocks in tiles of bounded size, where :mod:`~porchlight.llm.anchor_tree` scores
only the candidates that can fall in a window. Each tile emits only the top k per window. Positives are found first, by
the same search with an unbounded window, in tiles partitioned by label hash. Pruning skips most of the computation when
anchors are clustered, and none when they are uniformly distributed.
"""

from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.llm.anchor_tree import search_tile
from porchlight.llm.corpus import deduplicate_by_key, staged
from porchlight.operators.frames import lookup_join, top_k_per_group
from porchlight.session import core_count, task_count

# Labels are hashed to at most this many tile grids, which bounds the broadcast table of grid shapes.
MAX_GRIDS = 1 << 16
# Anchors are bucketed by label to keep tree edges short. A block holds about this many buckets, to balance block sizes.
_BUCKETS_PER_BLOCK = 8
_MATCH_SCHEMA = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"
_UNBOUNDED_WINDOW_SQL = f"struct(0L AS positive_id, 0L AS positive_score, {-(1 << 62)}L AS least, {1 << 62}L AS most)"


class TilingConfig(NamedTuple):
    """Approximate number of anchors and candidates per tile. Does not affect results."""

    anchors: int = 1024
    candidates: int = 32_768


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: float = 256,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Mine training triplets from rows of ``vec_id``, ``embedding`` and ``label``, for anchors matching ``is_anchor``.

    Each component ``x`` is quantised to ``floor(scale * x)``, so scores are integer inner products, reproducible across
    machines. Rows are ranked by descending score, then ascending id. An anchor's positives are the top ``positives``
    other rows with its label. Each positive gets the top ``negatives`` rows of other labels that score within the
    inclusive ``percent`` range of its own score. A pair with an empty window (e.g. a score below zero) yields no rows.

    Returns ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows with a null id, label or vector, or a null or non-finite component, are dropped. Short and
    empty vectors are zero-padded. Duplicate ids are handled by :func:`~porchlight.llm.corpus.deduplicate_by_key`, other
    columns are ignored, and empty input returns no rows. Vectors whose scores could exceed 2 ** 60 raise an error.
    """
    if min(positives, negatives, *tiling) < 1 or not 0 <= percent[0] <= percent[1]:
        raise ValueError(
            "counts and tile sizes must be positive, and the percentages ascend from 0"
        )
    rows = staged(_quantise_embeddings(embeddings, is_anchor, scale))
    n_rows = rows.count()
    rows_per_core = max(ceil(n_rows / core_count(rows.sparkSession)), 1)
    tiling = tiling._replace(candidates=min(tiling.candidates, rows_per_core))
    anchors = staged(
        _bucket_anchors(
            rows.filter("is_anchor"), ceil(tiling.anchors / _BUCKETS_PER_BLOCK)
        )
    )

    n_grids = min(max(ceil(n_rows / tiling.candidates), 1), MAX_GRIDS)
    unbounded_anchors = anchors.withColumn(
        "windows", F.expr(f"array({_UNBOUNDED_WINDOW_SQL})")
    )
    positive_pairs = _search_top_k(
        unbounded_anchors, rows, positives, True, n_grids, tiling
    )
    windowed_anchors = staged(
        anchors.join(_build_score_windows(positive_pairs, percent), "id")
    )
    return _search_top_k(
        windowed_anchors, rows, negatives, False, 1, tiling
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    columns = (
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>"),
        F.col("label").cast("string"),
    )
    rows = embeddings.select(*columns, is_anchor).toDF(
        "vec_id", "embedding", "label", "is_anchor"
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null, so both are filtered out.
    valid_rows = rows.filter(
        "label IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    return deduplicate_by_key(valid_rows, "vec_id", ["embedding", "label"]).selectExpr(
        "vec_id AS id",
        "label",
        f"transform(embedding, x -> floor({float(scale)!r}D * x)) AS vector",
        "is_anchor",
    )


def _bucket_anchors(anchors: DataFrame, bucket_size: int) -> DataFrame:
    bucket_counts = anchors.groupBy("label").agg(
        F.expr(f"ceil(count(*) / {bucket_size}) AS lots")
    )
    joined = lookup_join(anchors, bucket_counts, ["label"])
    return joined.selectExpr(
        "id", "label", "vector", "xxhash64(label, pmod(xxhash64(id), lots)) AS lot"
    )


def _build_score_windows(
    positive_pairs: DataFrame, percent: tuple[int, int]
) -> DataFrame:
    """Collect each anchor's windows as inclusive integer bounds on a negative's score."""
    lower, upper = (f"CAST(score AS decimal(20)) * {pct} / 100" for pct in percent)
    bounds = f"bigint(ceil({lower})) AS least, bigint(floor({upper})) AS most"
    windows = positive_pairs.selectExpr(
        "anchor_id",
        f"struct(id AS positive_id, score AS positive_score, {bounds}) AS scores",
    )
    non_empty = windows.filter("scores.least <= scores.most")
    return non_empty.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("scores").alias("windows")
    )


def _search_top_k(
    anchors: DataFrame,
    rows: DataFrame,
    k: int,
    same_label: bool,
    n_grids: int,
    tiling: TilingConfig,
) -> DataFrame:
    """Return the top ``k`` rows in each window of each anchor, with their ranks."""
    candidates = rows.selectExpr(
        "id", "label", "vector", "xxhash64(id) AS lot", "NULL AS windows"
    )
    combined = anchors.unionByName(candidates).withColumn(
        "grid", F.expr(f"pmod(xxhash64(label), {n_grids})")
    )
    grid_shapes = combined.groupBy("grid").agg(
        F.expr(f"ceil(count(windows) / {tiling.anchors}) AS down"),
        F.expr(f"ceil(count_if(windows IS NULL) / {tiling.candidates}) AS across"),
    )
    # Replicate each anchor to every tile in its grid row, and each candidate to every tile in its grid column.
    row_tiles = "sequence(pmod(lot, down) * across, (pmod(lot, down) + 1) * across - 1)"
    column_tiles = "sequence(pmod(lot, across), down * across - 1, across)"
    tile_expr = f"explode(if(windows IS NULL, {column_tiles}, {row_tiles})) AS tile"
    tiled = combined.join(F.broadcast(grid_shapes.filter("down > 0")), "grid")
    tiled = tiled.selectExpr("grid", tile_expr, "id", "label", "vector", "windows")

    def search(tile_rows: pa.Table) -> pa.Table:
        return search_tile(tile_rows, k, same_label)

    tiles = tiled.repartition(task_count(rows.sparkSession), "grid", "tile").groupBy(
        "grid", "tile"
    )
    matches = tiles.applyInArrow(search, _MATCH_SCHEMA)
    return top_k_per_group(
        matches, ["anchor_id", "positive_id"], [F.desc("score"), "id"], k
    )
