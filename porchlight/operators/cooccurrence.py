"""Co-occurrence counts: the number of baskets that two members share.

With users as baskets and items as members, this gives "who viewed this also viewed"; with the roles swapped, it gives
user similarity. Inputs are distinct ``(basket, member)`` rows.
"""

from collections.abc import Sequence
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.kernels.overlap import top_k_overlaps
from porchlight.operators.fanout import (
    ROWS_PER_SALT_BUCKET,
    count_rows_per_join_key,
    salted_join,
)
from porchlight.operators.frames import in_tiles, lookup_join
from porchlight.operators.sparse import PartitionLimits, Product, ScoringRule, multiply
from porchlight.session import core_count, run_concurrently
from porchlight.sources.scratch import materialize

# Sets per side of an all-pairs tile, and the number of tiled pairs that cost as much as one sparse product term.
SETS_PER_TILE = 16_384
PAIRS_PER_TERM = 30

# Each HyperLogLog sketch has 2 ** 16 registers, giving a standard error of 0.4%.
SKETCH_SIZE_BITS = 16
# Maximum relative standard error that sampling may add to a pair count estimate.
PAIR_ESTIMATE_ERROR = 0.007


def memberships(rows: DataFrame, basket: str, member: str) -> DataFrame:
    """Materialize the distinct ``(basket, member)`` pairs of two columns for reuse by the operators below."""
    return materialize(
        rows.selectExpr(f"{basket} AS basket", f"{member} AS member").distinct()
    )


def build_cooccurrence_matrix(
    members: DataFrame, rows_per_bucket: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return ``(member, other, shared)`` for all co-occurring pairs. The join salts large baskets and can spill."""
    pairs = salted_join(
        members,
        members.withColumnRenamed("member", "other"),
        ["basket"],
        rows_per_bucket,
    )
    return symmetrize_pairs(
        pairs.filter("member < other")
        .groupBy("member", "other")
        .agg(F.expr("count(*) AS shared"))
    )


def find_neighbours(
    members: DataFrame,
    min_shared: int = 1,
    top: int | None = None,
    limits: PartitionLimits = PartitionLimits(),
) -> Product:
    """Find each member's exact neighbours with at least ``min_shared`` shared baskets, optionally only the ``top`` N.

    All pairs of a very large basket are generated only for the full matrix, where they are part of the output.
    """
    return count_shared_baskets(
        members, members, ScoringRule(at_least=min_shared, top=top), limits
    )


def count_shared_baskets(
    sources: DataFrame,
    targets: DataFrame,
    rule: ScoringRule,
    limits: PartitionLimits = PartitionLimits(),
) -> Product:
    """Count the baskets shared by each source member and each target member, excluding self-pairs."""
    left = sources.selectExpr(
        "member AS source", "basket AS via", "1 AS weight", "member AS skip"
    )
    right = targets.selectExpr("basket AS via", "member AS target", "1 AS value")
    return multiply(left, right, rule, limits)


def get_cooccurring_members(members: DataFrame) -> DataFrame:
    """Return the members that share a basket with at least one other member."""
    shared_baskets = members.groupBy("basket").count().filter("count > 1")
    return (
        lookup_join(members, shared_baskets, ["basket"], "left_semi")
        .select("member")
        .distinct()
    )


def compute_pair_increments(
    new: DataFrame,
    existing: DataFrame,
    group_cols: Sequence[str] = (),
    rows_per_bucket: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return the ``(member, other, shared)`` count increments from adding ``new`` memberships to ``existing`` ones.

    Only pairs with ``member < other`` are returned. The two inputs must be disjoint. Each group in ``group_cols``
    has its own co-occurrence matrix.
    """
    join_keys = [*group_cols, "basket"]
    combined = existing.selectExpr(*join_keys, "member AS other", "true AS is_known")
    combined = combined.union(new.selectExpr(*join_keys, "member", "false"))
    pairs = salted_join(new, combined, join_keys, rows_per_bucket).filter(
        "is_known OR member < other"
    )
    ordered = pairs.selectExpr(
        *group_cols,
        "least(member, other) AS member",
        "greatest(member, other) AS other",
    )
    return ordered.groupBy(*group_cols, "member", "other").agg(
        F.expr("count(*) AS shared")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Expand one-directional ``(member, other)`` pairs into both directions."""
    value_cols = [name for name in pairs.columns if name not in ("member", "other")]
    return pairs.selectExpr(
        "stack(2, member, other, other, member) AS (member, other)", *value_cols
    )


def find_top_k_with_ties(
    sources: DataFrame,
    targets: DataFrame,
    k: int,
    min_shared: int,
    limits: PartitionLimits,
) -> DataFrame:
    """Return ``(source, target, score)`` for each source's top ``k`` targets, including self-matches and ties.

    Both inputs have ``(member, baskets)`` rows. When most pairs overlap, tiled all-pairs counting is cheaper than
    generating the terms of the sparse product, so the strategy is chosen by estimated cost.
    """
    left, right = (
        df.selectExpr("member", "explode(baskets) AS via") for df in (sources, targets)
    )
    (num_terms,) = (
        count_rows_per_join_key(left, right, ["via"])
        .selectExpr("coalesce(sum(joined_rows), 0)")
        .first()
    )
    if num_terms * PAIRS_PER_TERM > (num_sources := sources.count()) * (
        num_targets := targets.count()
    ):
        pairs = _score_all_pairs(
            sources, targets, num_sources, num_targets, k, min_shared
        )
    else:
        left = left.selectExpr(
            "member AS source", "via", "1 AS weight", "if(false, member, NULL) AS skip"
        )
        right = right.selectExpr("via", "member AS target", "1 AS value")
        pairs = multiply(left, right, ScoringRule(at_least=min_shared), limits).rows()
    rank = F.expr("rank() OVER (PARTITION BY source ORDER BY score DESC)")
    return pairs.withColumn("rank", rank).filter(f"rank <= {k}").drop("rank")


def _score_all_pairs(
    sources: DataFrame,
    targets: DataFrame,
    num_sources: int,
    num_targets: int,
    k: int,
    min_shared: int,
) -> DataFrame:
    grid_cols = ceil(num_targets / SETS_PER_TILE)
    grid_rows = max(
        ceil(num_sources / SETS_PER_TILE),
        min(ceil(core_count(sources.sparkSession) / grid_cols), num_sources),
    )
    row_start = f"pmod(xxhash64(member), {grid_rows}) * {grid_cols}"
    col_index = f"pmod(xxhash64(member), {grid_cols})"
    hashed_cols = "member", "transform(baskets, basket -> xxhash64(basket)) AS baskets"
    rows = sources.selectExpr(
        *hashed_cols,
        f"sequence({row_start}, {row_start} + {grid_cols - 1}) AS tiles",
        "true AS asks",
    ).union(
        targets.selectExpr(
            *hashed_cols,
            f"sequence({col_index}, {grid_rows * grid_cols - 1}, {grid_cols})",
            "false",
        )
    )

    def score_tile(tile: pa.Table) -> pa.Table:
        tile_sources = tile.filter(tile["asks"])
        tile_targets = tile.filter(pc.invert(tile["asks"]))
        return top_k_overlaps(
            tile_sources, tile_targets, min(k, len(tile)), min_shared, with_ties=True
        )

    tiled = rows.selectExpr(
        "explode(CAST(tiles AS array<int>)) AS tile", "member", "baskets", "asks"
    )
    id_type = dict(sources.dtypes)["member"]
    return in_tiles(tiled, grid_rows * grid_cols).applyInArrow(
        score_tile, f"source {id_type}, target {id_type}, score bigint"
    )


def count_baskets_per_member(members: DataFrame) -> DataFrame:
    """Return ``(member, reach)``, where ``reach`` is the number of baskets that contain the member."""
    return materialize(members.groupBy("member").agg(F.expr("count(*) AS reach")))


def add_shared_basket_counts(
    pairs: DataFrame, members: DataFrame, basket_counts: DataFrame
) -> DataFrame:
    """Add the number of baskets shared in ``members`` to the score of each ``(member, other, score)`` pair.

    The member with fewer baskets drives the lookup, so a crawler's baskets are not expanded for each of its pairs.
    """
    with_counts = lookup_join(
        lookup_join(pairs, basket_counts, ["member"]),
        basket_counts.toDF("other", "other_reach"),
        ["other"],
    )
    oriented_pairs = with_counts.selectExpr(
        "member AS first",
        "other AS second",
        "if(reach <= other_reach, member, other) AS member",
        "if(reach <= other_reach, other, member) AS other",
    )
    members = members.select("member", "basket")
    candidates = lookup_join(oriented_pairs, members, ["member"])
    shared = lookup_join(
        candidates, members.toDF("other", "basket"), ["other", "basket"], "left_semi"
    )
    partial_scores = pairs.select("member", "other", "score").union(
        shared.selectExpr("first", "second", "1L")
    )
    return partial_scores.groupBy("member", "other").agg(F.expr("sum(score) AS score"))


def estimate_cardinalities(
    history: DataFrame, relative_error: float = PAIR_ESTIMATE_ERROR
) -> DataFrame:
    """Count the rows of each ``feed`` and estimate its users, items, user-item pairs and co-occurring item pairs.

    Each item is hashed twice into the same range, and only pairs with matching hashes are generated. This samples
    each distinct pair with a known probability, regardless of how many users share it (Amossen, Campagna and Pagh,
    "Better Size Estimation for Sparse Matrix Products"). The hash range grows with the largest basket to keep the
    work linear, but is capped so that the relative standard error from sampling stays below ``relative_error``.
    """
    min_sample_size = ceil(relative_error**-2)

    def approx_distinct_expr(*columns: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg(xxhash64({', '.join(columns)}), {SKETCH_SIZE_BITS}))"

    user_items = materialize(history.groupBy("feed", "user_id", "item_id").count())
    baskets = user_items.groupBy("feed", "user_id").agg(
        F.expr("count(*) AS size"), F.expr("sum(count) AS lines")
    )
    per_feed = baskets.groupBy("feed").agg(
        F.expr("sum(lines) AS n_rows"),
        F.expr("count(*) AS n_users"),
        F.expr("sum(size) AS n_user_items"),
        F.expr(
            f"greatest(1, floor(max(size) / {min_sample_size} * (max(size) - 1))) AS span"
        ),
    )
    item_counts = user_items.groupBy("feed").agg(
        F.expr(f"{approx_distinct_expr('item_id')} AS n_items")
    )
    feed_stats, item_counts = run_concurrently(
        history.sparkSession,
        lambda: materialize(per_feed),
        lambda: materialize(item_counts),
    )

    with_span = user_items.join(feed_stats.select("feed", "span"), "feed")
    left = with_span.selectExpr(
        "feed", "user_id", "pmod(xxhash64(1, item_id), span) AS slot", "item_id"
    )
    right = with_span.selectExpr(
        "feed",
        "user_id",
        "pmod(xxhash64(2, item_id), span) AS slot",
        "item_id AS other_id",
    )
    sampled_pairs = salted_join(
        left, right, ["feed", "user_id", "slot"], heavy=[]
    ).filter("item_id != other_id")
    pair_counts = sampled_pairs.groupBy("feed").agg(
        F.expr(f"{approx_distinct_expr('item_id', 'other_id')} AS picked")
    )
    stats = (
        feed_stats.join(item_counts, "feed")
        .join(pair_counts, "feed", "left")
        .fillna(0, ["picked"])
    )
    return stats.selectExpr(
        "feed",
        "n_rows",
        "n_users",
        "n_items",
        "n_user_items",
        "picked * span AS n_item_pairs",
    )
