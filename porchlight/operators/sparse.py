"""Sparse matrix multiplication, used for co-occurrence and all neighbour-based suggestions.

``left`` is ``(source, via, weight, skip)`` and ``right`` is ``(via, target, value)``. Each pair of rows matching on
the join key ``via`` produces a *term*, and terms are aggregated by source and target into an *entry* with a ``score``.
A non-null ``skip`` is a target to exclude for that source; exclusion-only rows have a null ``via``.

Terms far outnumber the input rows, so they are not shuffled. Instead, sources are partitioned into *tiles* of bounded
work. Each tile receives the adjacency lists that its sources need and returns their final, sorted entries. When only
the best entries are needed, a tile does not fully expand a source's longest list. Sources with the same longest list
are co-located to avoid replicating that list to every tile.

*Wide* sources fall back to salted joins, which can spill to disk. A source is wide if its lists or terms do not fit in
a tile, or if it has several *hubs* (hot join keys whose term count exceeds a limit) and such sources account for most
of the work. The fallback also avoids fully expanding hubs.
"""

from dataclasses import dataclass, replace
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.kernels import sparse as kernel
from porchlight.operators.fanout import (
    ROWS_PER_SALT_BUCKET,
    count_rows_per_join_key,
    salted_join,
)
from porchlight.operators.frames import in_tiles, lookup_join, top_k_per_group
from porchlight.session import core_count
from porchlight.sources.scratch import materialize

_PAIR_KEY = ["source", "target"]
# Up to this many full tiles of work, replicating a list to every tile is cheaper than planning its placement.
_SMALL_TILE_COUNT = 4
_BUNDLES_PER_TILE = 64
_TILES_PER_GROUP = 8
# A worker holds a tile's lists and entries in memory at once. This target fill ratio leaves headroom for a long list.
_TILE_FILL_RATIO = 1 / 6


@dataclass(frozen=True)
class PartitionLimits:
    """Size thresholds that control how the work is partitioned. They never affect the result."""

    tile_terms: int = 4_000_000
    hub_terms: int = 100_000_000
    long_list: int = 2000
    lane_rows: int = ROWS_PER_SALT_BUCKET

    @property
    def planned_terms(self) -> float:
        """The target work per tile, which is also the maximum that a single source may contribute."""
        return _TILE_FILL_RATIO * self.tile_terms


@dataclass(frozen=True)
class ScoringRule:
    """Defines how terms are aggregated into entries, and which entries are kept.

    A score is the sum of ``weight * value`` over its terms, which must be non-negative. With ``strongest``, it is the
    maximum weight instead, with ties broken by the lowest ``via``, and the entry keeps that term's ``via`` and
    ``value``. ``at_least`` is the minimum score, and may exceed 1 only when no single term does. ``top`` limits each
    source to that many entries, sorted by :attr:`order`.
    """

    strongest: bool = False
    at_least: int = 1
    top: int | None = None

    def __post_init__(self) -> None:
        if self.top is not None and self.top < 1:
            raise ValueError("a top holds at least one entry")

    @property
    def fields(self) -> list[str]:
        return (
            ["target", "score", "via", "value"]
            if self.strongest
            else ["target", "score"]
        )

    @property
    def merits(self) -> list[str]:
        """The fields used to rank entries, each in descending order."""
        return ["score", "value"] if self.strongest and self.top else ["score"]

    @property
    def order(self) -> list[Column | str]:
        return [*map(F.desc, self.merits), "target"]

    @property
    def is_selective(self) -> bool:
        return self.top is not None or self.at_least > 1


@dataclass(frozen=True)
class Product:
    """A matrix product: ``packed`` has sorted ``entries`` per tiled source, ``loose`` has flat rows for wide ones."""

    rule: ScoringRule
    packed: DataFrame
    loose: DataFrame | None

    def rows(self) -> DataFrame:
        """Return one row per entry, with ``source`` and the rule's fields."""
        exploded = self.packed.selectExpr("source", "inline(entries)")
        return (
            exploded
            if self.loose is None
            else exploded.union(self.loose.selectExpr(*exploded.columns))
        )

    def ranked(self) -> DataFrame:
        """Return one row per entry, with ``source``, a 1-based ``rank`` and the rule's fields. Requires ``top``."""
        exploded = self.packed.selectExpr("source", "posexplode(entries)").selectExpr(
            "source", "pos + 1 AS rank", "col.*"
        )
        return exploded if self.loose is None else exploded.unionByName(self.loose)

    def lists(self) -> DataFrame:
        """Return one row per source, for outputs that require all of its entries in a single array."""
        if self.loose is None:
            return self.packed
        sort_keys = ", ".join(f"-{name}" for name in self.rule.merits)
        entry_expr = (
            f"struct({sort_keys}, struct({', '.join(self.rule.fields)}) AS entry)"
        )
        return self.packed.union(
            self.loose.groupBy("source").agg(
                F.expr(f"sort_array(collect_list({entry_expr})).entry")
            )
        )

    def materialized(self) -> "Product":
        """Return a materialized copy that can be reused without recomputation."""
        return replace(
            self,
            packed=materialize(self.packed),
            loose=self.loose and materialize(self.loose),
        )


def multiply(
    left: DataFrame,
    right: DataFrame,
    rule: ScoringRule = ScoringRule(),
    limits: PartitionLimits = PartitionLimits(),
    right_lists: DataFrame | None = None,
) -> Product:
    """Compute the exact matrix product. The inputs are scanned several times, so they should be cheap to read.

    ``right_lists`` extends ``right`` with additional join keys as ``(via, targets, amounts)``, with targets and values
    already collected into parallel arrays. These are shuffled whole, without being sorted and aggregated again.
    """
    key_counts = count_rows_per_join_key(
        left, _flatten_right(right, right_lists), ["via"]
    )
    totals = key_counts.selectExpr(
        "sum(joined_rows + left_rows)",
        "max(joined_rows)",
        "sum(left_rows + right_rows)",
        "sum(1 + right_rows) FILTER (WHERE left_rows > 0)",
    )
    total_work, max_key_terms, input_rows, reachable_rows = (
        total or 0 for total in totals.first()
    )
    hub_threshold = limits.hub_terms if rule.is_selective else max_key_terms
    no_wide_sources = (
        max_key_terms <= hub_threshold and reachable_rows <= limits.planned_terms
    )
    num_cores = core_count(left.sparkSession)
    if (
        no_wide_sources
        and max(input_rows, total_work / _SMALL_TILE_COUNT) <= limits.tile_terms
    ):
        num_tiles = _compute_tile_count(total_work, num_cores, limits)
        tiled_left = left.withColumn(
            "tile", F.expr(f"int(pmod(xxhash64(source), {num_tiles}))")
        )
        return Product(
            rule,
            _multiply_by_tiles(
                tiled_left,
                _build_adjacency_lists(right, right_lists),
                rule,
                num_tiles,
                limits,
            ),
            None,
        )

    key_counts = materialize(key_counts)
    bundled_loads, total_work, has_wide_sources = _assign_bundles(
        _estimate_source_loads(left, key_counts, rule, hub_threshold, limits), limits
    )
    num_tiles = _compute_tile_count(total_work, num_cores, limits)
    tile_assignments = _assign_tiles(
        bundled_loads, max(num_cores, num_tiles // _TILES_PER_GROUP), limits
    )
    tiled_left = materialize(
        lookup_join(left, tile_assignments, ["source"], "left").fillna(
            {"is_wide": False, "tile": 0}
        )
    )
    wide_entries = None
    if has_wide_sources:
        wide_left = materialize(tiled_left.filter("is_wide").select(*left.columns))
        wide_entries = _multiply_by_joins(
            wide_left,
            _get_reachable_targets(wide_left, right, right_lists),
            key_counts,
            rule,
            limits.lane_rows,
        )
    bounded_right = right.join(
        materialize(key_counts.filter(f"right_rows > {limits.tile_terms}")),
        "via",
        "left_anti",
    )
    packed_entries = _multiply_by_tiles(
        tiled_left.filter("NOT is_wide"),
        _build_adjacency_lists(bounded_right, right_lists),
        rule,
        num_tiles,
        limits,
    )
    return Product(rule, packed_entries, wide_entries)


def _flatten_right(right: DataFrame, right_lists: DataFrame | None) -> DataFrame:
    return (
        right
        if right_lists is None
        else right.union(
            right_lists.selectExpr("via", "inline(arrays_zip(targets, amounts))")
        )
    )


def _get_reachable_targets(
    left: DataFrame, right: DataFrame, right_lists: DataFrame | None
) -> DataFrame:
    """Return ``(via, target, value)`` for the keys in ``left``, so that a few wide sources do not shuffle all lists."""
    join_keys = materialize(left.select("via").distinct())
    return materialize(
        _flatten_right(
            right.join(join_keys, "via", "left_semi"),
            right_lists and right_lists.join(join_keys, "via", "left_semi"),
        )
    )


def _estimate_source_loads(
    left: DataFrame,
    key_counts: DataFrame,
    rule: ScoringRule,
    hub_threshold: float,
    limits: PartitionLimits,
) -> DataFrame:
    """Return each source's estimated ``work``, ``longest`` list length, that list's id (``anchor``) and ``is_wide``.

    Having several hubs makes sources wide only if expanding them would cost more than all other sources combined.
    """
    anchor_expr = f"shiftleft(least(right_rows, {(1 << 31) - 1}), 32) + pmod(xxhash64(via), {1 << 32}) AS anchor"
    links = left.join(key_counts, "via").selectExpr(
        "source", "right_rows", f"joined_rows > {hub_threshold} AS is_hub", anchor_expr
    )
    links = links.union(
        left.filter("via IS NULL").selectExpr("source", "0L", "false", "0L")
    )
    pruned_terms_expr = (
        f"if(max(right_rows) > {limits.long_list}, max(right_rows), 0)"
        if rule.is_selective
        else "0"
    )
    work_expr = f"double(sum(1 + right_rows) - {pruned_terms_expr})"
    loads = materialize(
        links.groupBy("source").agg(
            F.expr(f"{work_expr} AS work"),
            F.expr("max(right_rows) AS longest"),
            F.expr("max(anchor) AS anchor"),
            F.expr(
                f"sum(1 + right_rows) > {limits.tile_terms} OR {work_expr} > {limits.planned_terms} AS is_wide"
            ),
            F.expr("count_if(is_hub) > 1 AS has_hubs"),
        )
    )
    multi_hub_work, other_work = loads.selectExpr(
        "sum(if(has_hubs, work, 0))", "sum(if(has_hubs, 0, work))"
    ).first()
    if multi_hub_work and multi_hub_work > other_work:
        return loads.withColumn("is_wide", F.expr("is_wide OR has_hubs"))
    return loads


def _assign_bundles(
    loads: DataFrame, limits: PartitionLimits
) -> tuple[DataFrame, float, bool]:
    """Return the loads with a bundle id (``parcel``), the total work, and whether any source is wide.

    Total work counts the terms and list targets of all bundles. A bundle is split only when its tile is full. Its
    sources share the same longest list, and their combined term count is roughly that list's length or more. A long
    list is therefore replicated to few tiles, and a tile's input stays within a small multiple of its term count.
    """
    capacity_expr = (
        f"greatest(max(longest), {ceil(limits.tile_terms / _BUNDLES_PER_TILE)})"
    )
    groups = loads.groupBy("anchor", "is_wide")
    groups = groups.agg(
        *map(
            F.expr,
            [
                "sum(work) AS work",
                "max(longest) AS longest",
                f"{capacity_expr} AS capacity",
            ],
        )
    )
    groups = materialize(groups.withColumn("parcels", F.expr("ceil(work / capacity)")))
    total_work, has_wide_sources = groups.selectExpr(
        "sum(if(is_wide, 0, work + parcels * longest))", "any(is_wide)"
    ).first()
    split_groups = groups.filter("parcels > 1").select("anchor", "is_wide", "parcels")
    bundle_expr = (
        "xxhash64(anchor, pmod(xxhash64(source), coalesce(parcels, 1))) AS parcel"
    )
    bundled_loads = lookup_join(
        loads, split_groups, ["anchor", "is_wide"], "left"
    ).selectExpr(*loads.columns, bundle_expr)
    return bundled_loads, total_work or 0, bool(has_wide_sources)


def _compute_tile_count(
    total_work: float, num_cores: int, limits: PartitionLimits
) -> int:
    return num_cores * max(1, ceil(total_work / limits.planned_terms / num_cores))


def _assign_tiles(
    bundled_loads: DataFrame, num_groups: int, limits: PartitionLimits
) -> DataFrame:
    """Return ``(source, is_wide, tile)``, such that no tile exceeds its target work by more than its last source.

    Hash partitioning balances tiles only on average, and skew would grow with the tile count. Instead, bundles are
    hashed into groups (``pile``), and each group is split into tiles by a running total. A bundle's longest list is
    counted once, on its last row. If that list exceeds the target work, its length becomes the work budget, to
    amortize the cost of shuffling it.
    """
    window_spec = "PARTITION BY pile ORDER BY parcel, source"
    transfer_cost_expr = f"if(parcel <=> lead(parcel) OVER ({window_spec}), 0, longest)"
    share_expr = f"if(is_wide, 0, (work + {transfer_cost_expr}) / greatest(longest, {ceil(limits.planned_terms)})) AS share"
    grouped_loads = bundled_loads.selectExpr(
        "*", f"pmod(parcel, {num_groups}) AS pile"
    ).selectExpr("*", share_expr)
    tile_index_expr = (
        f"bigint(sum(share) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - share)"
    )
    return grouped_loads.selectExpr(
        "source", "is_wide", f"int(pile + {num_groups} * {tile_index_expr}) AS tile"
    )


def _build_adjacency_lists(
    right: DataFrame, right_lists: DataFrame | None
) -> DataFrame:
    adjacency_lists = right.groupBy("via").agg(
        F.expr("collect_list(struct(target, value)) AS entries")
    )
    adjacency_lists = adjacency_lists.selectExpr(
        "via", "entries.target AS targets", "entries.value AS amounts"
    )
    return (
        adjacency_lists if right_lists is None else adjacency_lists.union(right_lists)
    )


def _multiply_by_tiles(
    left: DataFrame,
    adjacency_lists: DataFrame,
    rule: ScoringRule,
    num_tiles: int,
    limits: PartitionLimits,
) -> DataFrame:
    """Compute the packed entries of sources already assigned to a ``tile``. ``num_tiles`` is approximate."""
    links = left.select("tile", "source", "via", "weight", "skip")
    tiles_by_key = (
        links.filter("via IS NOT NULL")
        .groupBy("via")
        .agg(F.expr("collect_set(tile) AS tiles"))
    )
    # The join streams its left side, so it copies a list for one tile at a time. An explode would buffer all copies.
    replicated_lists = tiles_by_key.selectExpr("via", "explode(tiles) AS tile").join(
        adjacency_lists.hint("merge"), "via"
    )
    # Alias the join key, because Spark prunes a cogroup's right-side columns that also appear on the left.
    tiled_lists = replicated_lists.selectExpr(
        "tile", "via AS owner", "targets", "amounts"
    )

    right_types = adjacency_lists.selectExpr(
        "via", "targets[0] AS target", "amounts[0] AS value"
    ).dtypes
    column_types = {**dict(left.dtypes), **dict(right_types), "score": "bigint"}
    entry_schema = ", ".join(f"{name} {column_types[name]}" for name in rule.fields)
    options = kernel.MultiplyOptions(
        rule.strongest, rule.merits, rule.at_least, rule.top, limits.long_list
    )

    def multiply_tile(links_table: pa.Table, lists_table: pa.Table) -> pa.Table:
        return kernel.multiply_tile(links_table, lists_table, options)

    cogrouped = in_tiles(links, num_tiles).cogroup(in_tiles(tiled_lists, num_tiles))
    return cogrouped.applyInArrow(
        multiply_tile,
        f"source {column_types['source']}, entries array<struct<{entry_schema}>>",
    )


def _compute_terms(joined: DataFrame, rule: ScoringRule) -> DataFrame:
    score_expr = "bigint(weight)" if rule.strongest else "bigint(weight) * value"
    return joined.withColumn("score", F.expr(score_expr)).selectExpr(
        "source", *rule.fields
    )


def aggregate_terms(terms: DataFrame, rule: ScoringRule) -> DataFrame:
    """Aggregate terms, which have ``source`` and the rule's fields, into one entry per source and target."""
    if not rule.strongest:
        return terms.groupBy(*_PAIR_KEY).agg(F.expr("sum(score) AS score"))
    best_terms = terms.groupBy(*_PAIR_KEY).agg(
        F.expr("min(struct(-score AS distance, via, value)) AS best")
    )
    return best_terms.selectExpr(
        *_PAIR_KEY, "-best.distance AS score", "best.via", "best.value"
    )


def _multiply_by_joins(
    left: DataFrame,
    right: DataFrame,
    key_counts: DataFrame,
    rule: ScoringRule,
    rows_per_bucket: int,
) -> DataFrame:
    """Compute the entries of wide sources with salted joins, returning one row per entry.

    Under a selective rule, links to hubs are *deferred*: they produce terms only for existing candidates, which are
    the targets reached through other links or selected as the hubs' top targets.
    """
    links = left.filter("via IS NOT NULL").select("source", "via", "weight")
    excluded = (
        left.filter("skip IS NOT NULL")
        .selectExpr("source", "skip AS target")
        .distinct()
    )
    hubs = (
        count_rows_per_join_key(links, right, ["via"])
        .filter(f"joined_rows > {rows_per_bucket**2}")
        .select("via", "joined_rows")
    )
    if not rule.is_selective or (hubs := materialize(hubs)).isEmpty():
        entries = aggregate_terms(
            _compute_terms(salted_join(links, right, ["via"], rows_per_bucket), rule),
            rule,
        )
    else:
        hub_links = materialize(lookup_join(links, hubs, ["via"]))
        hub_targets = materialize(lookup_join(right, hubs, ["via"], "left_semi"))
        if rule.top:
            deferred = hub_links.select(*links.columns)
            excludable_counts = _count_excludable_targets(
                links, deferred, excluded, key_counts, rule
            )
            hub_candidates = _find_top_hub_targets(
                deferred, hub_targets, excludable_counts, rule, rows_per_bucket
            )
        else:
            # If each source defers n - 1 links, an entry with at least n terms still has one non-deferred term.
            deferred = top_k_per_group(
                hub_links, ["source"], [F.desc("joined_rows"), "via"], rule.at_least - 1
            )
            deferred = materialize(deferred.select(*links.columns))
            hub_candidates = None
        direct = salted_join(
            links.join(deferred, ["source", "via"], "left_anti"),
            right,
            ["via"],
            rows_per_bucket,
        )
        direct = materialize(aggregate_terms(_compute_terms(direct, rule), rule))
        candidates = (
            direct.select(*_PAIR_KEY)
            if hub_candidates is None
            else direct.select(*_PAIR_KEY).union(hub_candidates).distinct()
        )
        hub_matches = candidates.join(deferred, "source").join(
            hub_targets, ["via", "target"]
        )
        entries = aggregate_terms(direct.union(_compute_terms(hub_matches, rule)), rule)
    entries = entries.filter(f"score >= {rule.at_least}").join(
        excluded, _PAIR_KEY, "left_anti"
    )
    return (
        top_k_per_group(entries, ["source"], rule.order, rule.top)
        if rule.top
        else entries
    )


def _count_excludable_targets(
    links: DataFrame,
    deferred: DataFrame,
    excluded: DataFrame,
    key_counts: DataFrame,
    rule: ScoringRule,
) -> DataFrame:
    """Return an upper bound on the number of hub targets that may be excluded for each source.

    Counts its ``skip`` targets and, with ``rule.strongest``, the targets that a link of equal weight may override.
    """
    counts = excluded.selectExpr("source", "1L AS lost")
    if rule.strongest:
        tied_links = links.join(deferred, ["source", "via"], "left_anti").join(
            deferred, ["source", "weight"], "left_semi"
        )
        counts = counts.union(
            tied_links.join(key_counts, "via").select("source", "right_rows")
        )
    return counts.groupBy("source").agg(F.expr("sum(lost) AS lost"))


def _find_top_hub_targets(
    hub_links: DataFrame,
    hub_targets: DataFrame,
    excludable_counts: DataFrame,
    rule: ScoringRule,
    rows_per_bucket: int,
) -> DataFrame:
    """Find the targets that can rank in each source's top-k through hubs alone.

    Sources with identical hub links form an equivalence class and share one ranking of targets. Each source reads
    that ranking only to a depth of ``rule.top`` plus its number of excludable targets.
    """
    members = materialize(
        hub_links.groupBy("source")
        .agg(F.expr("sort_array(collect_list(struct(via, weight))) AS links"))
        .join(excludable_counts, "source", "left")
        .selectExpr(
            "source",
            "links",
            "sha2(to_json(links), 256) AS class",
            f"{rule.top} + coalesce(lost, 0) AS depth",
        )
    )
    class_links = (
        members.select("class", "links")
        .distinct()
        .selectExpr("class AS source", "inline(links)")
    )
    class_entries = aggregate_terms(
        _compute_terms(
            salted_join(class_links, hub_targets, ["via"], rows_per_bucket), rule
        ),
        rule,
    )
    return get_top_class_targets(
        members, class_entries.withColumnRenamed("source", "class"), rule
    )


def get_top_class_targets(
    members: DataFrame, entries: DataFrame, rule: ScoringRule
) -> DataFrame:
    """For each ``(source, class, depth)`` member, return its class's top ``depth`` entries as ``(source, target)``."""
    (max_depth,) = members.selectExpr("coalesce(max(depth), 1)").first()
    top_targets = top_k_per_group(entries, ["class"], rule.order, max_depth).select(
        "class", "rank", "target"
    )
    requested_ranks = members.selectExpr(
        "source", "class", "explode(sequence(1, int(depth))) AS rank"
    )
    return lookup_join(requested_ranks, top_targets, ["class", "rank"]).select(
        *_PAIR_KEY
    )
