"""Approximate nearest neighbours by shared baskets, for data where popular baskets make the exact product quadratic.

Most members appear only in small baskets, so the exact product is cheap for them. *Heavy* members are instead sorted
by a MinHash band, which places similar sets together. The sorted rows are split into fixed-size tiles, and all pairs
within a tile are scored exactly. This avoids hot buckets, since even identical sets simply fill several tiles.

Each additional band is another chance to find a pair. The number of bands is adaptive: a sample of members is compared
with all the others to get ground truth, and bands are added until the sample reaches the target recall.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.kernels.overlap import top_k_overlaps, minhash_keys
from porchlight.operators.cooccurrence import count_shared_baskets
from porchlight.operators.frames import lookup_join, union_all
from porchlight.operators.recall import assured_recall
from porchlight.operators.sparse import PartitionLimits, ScoringRule
from porchlight.sources.scratch import materialize

log = logging.getLogger(__name__)

# Each band is range-partitioned into a few tiles per task. Boundaries come from a sample sized by the partition count.
_TILES_PER_PART = 4
_MAX_PARTS = 1024
_SAMPLE_PER_PART = 16
# Cost of one band per member, measured in exact-product terms.
_TERMS_PER_BAND = 200


class LshConfig(NamedTuple):
    """Locality-sensitive hashing (LSH) settings. The same ``seed`` gives the same result on any cluster.

    A member is heavy if the exact product would generate more than ``exact_terms`` pairs for it. Recall is measured on
    ``trials`` heavy members. The ``trials`` most active ones, which MinHash tends to miss, are compared with all others.
    Members in more than ``max_baskets`` baskets, such as brokers and crawlers, always use the exact product.
    """

    recall: float = 0.9
    first_bands: int = 3
    tile: int = 4096
    exact_terms: int = 2000
    max_baskets: int = 512
    trials: int = 256
    seed: int = 0


def find_approximate_neighbours(
    members: DataFrame, k: int, config: LshConfig = LshConfig(), min_overlap: int = 2
) -> DataFrame:
    """Return each member's approximate top ``k`` neighbours as ``(source, rank, target, score)``.

    Neighbours share at least ``min_overlap`` baskets. Scores are exact; only the selection among heavy members is
    approximate. Falls back to the exact product when that is cheaper, so it is at most a constant factor slower.
    """
    rule = ScoringRule(at_least=min_overlap, top=k)
    # The exact product does not expand a member's longest posting list.
    terms = F.expr(
        f"sum(count) - if(max(count) > {PartitionLimits.long_list}, max(count), 0) AS terms"
    )
    with_basket_sizes = lookup_join(
        members, members.groupBy("basket").count(), ["basket"]
    )
    member_costs = materialize(
        with_basket_sizes.groupBy("member").agg(F.expr("count(*) AS reach"), terms)
    )
    is_heavy = f"terms > {config.exact_terms} AND reach <= {config.max_baskets}"
    agg_exprs = (
        "count(*)",
        f"count_if({is_heavy})",
        f"sum(if({is_heavy}, double(terms), 0))",
    )
    member_count, heavy_count, exact_cost = member_costs.selectExpr(*agg_exprs).first()

    heavy_members = member_costs.filter(is_heavy).select("member")
    pairs = None
    heavy_rows = (
        members
        if heavy_count == member_count
        else lookup_join(members, heavy_members, ["member"], "left_semi")
    )
    if heavy_count and exact_cost > config.exact_terms * member_count:
        pairs = _find_pairs_by_bands(
            heavy_rows,
            heavy_count,
            rule,
            config,
            exact_cost / heavy_count / _TERMS_PER_BAND,
        )
    if pairs is None:
        return count_shared_baskets(members, members, rule).ranked()
    if heavy_count < member_count:
        light_rows = materialize(
            lookup_join(members, heavy_members, ["member"], "left_anti")
        )
        exact = count_shared_baskets(light_rows, members, rule), count_shared_baskets(
            materialize(heavy_rows), light_rows, rule
        )
        pairs = union_all(pairs, *(product.rows() for product in exact))
    return _rank_distinct_pairs(pairs, k).select("source", "rank", "target", "score")


def _rank_distinct_pairs(pairs: DataFrame, k: int, *extra_keys: str) -> DataFrame:
    """Return the top ``k`` pairs per source and ``extra_keys``, deduplicating pairs found by multiple bands."""
    rank_expr = f"dense_rank() OVER (PARTITION BY {', '.join(['source', *extra_keys])} ORDER BY score DESC, target) AS rank"
    return pairs.selectExpr("*", rank_expr).filter(f"rank <= {k}").distinct()


def _find_pairs_by_bands(
    members: DataFrame,
    member_count: int,
    rule: ScoringRule,
    config: LshConfig,
    max_bands: float,
) -> DataFrame | None:
    """Return pairs from enough bands to reach the target recall, or ``None`` if that needs more than ``max_bands``."""
    sets = members.groupBy("member").agg(
        F.expr("collect_list(xxhash64(basket)) AS baskets")
    )
    sets = sets.withColumn("draw", F.expr(f"xxhash64({config.seed}L, member)"))
    if member_count <= config.tile:
        return _compare_within_tiles(
            sets.withColumn("band", F.lit(0)).repartition(1), None, rule, member_count
        ).drop("is_true")

    sets = materialize(sets)
    num_partitions = min(ceil(member_count / config.tile / _TILES_PER_PART), _MAX_PARTS)
    sample = (
        sets.orderBy("draw")
        .limit(max(config.trials, _SAMPLE_PER_PART * num_partitions))
        .toArrow()
    )
    most_active = (
        sets.orderBy(F.desc(F.size("baskets")), "draw").limit(config.trials).toArrow()
    )
    shared_sets = (sample[: config.trials], most_active)
    bands = range(config.first_bands)
    results = []
    while not results or bands.stop <= max_bands:
        sorted_sets = _sort_sets_per_band(
            sets, sample, bands, num_partitions, config.seed
        )
        results.append(
            materialize(
                _compare_within_tiles(sorted_sets, shared_sets, rule, config.tile)
            )
        )
        recall = _estimate_recall(
            union_all(*results), shared_sets[0]["member"].to_pylist(), rule.top
        )
        log.info("%d bands reach a recall of at least %.3f", bands.stop, recall)
        if recall >= config.recall:
            return union_all(*results).filter("NOT is_true").drop("is_true")
        bands = range(bands.stop, 2 * bands.stop)
    return None


def _sort_sets_per_band(
    sets: DataFrame, sample: pa.Table, bands: range, num_partitions: int, seed: int
) -> DataFrame:
    """Replicate and sort the sets per band. Avoids Spark's range partitioning, whose boundaries vary between runs."""

    def compute_band_keys(rows: pa.Table | pa.RecordBatch, band: int) -> np.ndarray:
        return minhash_keys(rows["baskets"], rows["draw"].to_numpy(), band, seed)

    boundaries = [
        np.sort(compute_band_keys(sample, band))[
            np.arange(1, num_partitions) * len(sample) // num_partitions
        ]
        for band in bands
    ]

    def add_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band_index, band in enumerate(bands):
                keys = compute_band_keys(batch, band)
                band_columns = {
                    "band": np.full(len(batch), band, np.int32),
                    "part": (
                        band_index * num_partitions
                        + np.searchsorted(boundaries[band_index], keys)
                    ).astype(np.int32),
                    "key": pa.array(keys, pa.binary(keys.itemsize)).cast(pa.binary()),
                }
                yield pa.record_batch(
                    {
                        "member": batch["member"],
                        "baskets": batch["baskets"],
                        **band_columns,
                    }
                )

    schema = f"member {sets.dtypes[0][1]}, baskets array<bigint>, band int, part int, key binary"
    partitioned = sets.mapInArrow(add_band_keys, schema).repartitionById(
        len(bands) * num_partitions, "part"
    )
    return partitioned.sortWithinPartitions("key").drop("part", "key")


def _compare_within_tiles(
    sorted_sets: DataFrame,
    shared_sets: tuple[pa.Table, ...] | None,
    rule: ScoringRule,
    tile_size: int,
) -> DataFrame:
    """Find each member's top neighbours within its tile.

    ``shared_sets`` holds the recall sample and the most active members. In band 0, the most active members are added to
    every tile's targets, and the sample is compared with every tile to produce ground-truth pairs (``is_true``).
    """
    k = rule.top
    min_overlap = rule.at_least
    columns = ["member", "baskets"]

    def find_top_pairs(
        sources: pa.Table, targets: pa.Table, is_ground_truth: bool = False
    ) -> list[pa.RecordBatch]:
        top_pairs = top_k_overlaps(sources, targets, k, min_overlap)
        return top_pairs.append_column(
            "is_true", pa.repeat(is_ground_truth, len(top_pairs))
        ).to_batches()

    def score_tile(rows: pa.Table) -> list[pa.RecordBatch]:
        tile = rows.select(columns)
        if rows["band"][0].as_py() or not shared_sets:
            return find_top_pairs(tile, tile)
        sample, most_active = (
            table.select(columns).cast(tile.schema) for table in shared_sets
        )
        extra_targets = most_active.filter(
            pc.invert(pc.is_in(most_active["member"], tile["member"].combine_chunks()))
        )
        return find_top_pairs(
            tile, pa.concat_tables([tile, extra_targets])
        ) + find_top_pairs(sample, tile, True)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.Table.from_batches([*buffer, batch])
            for start in range(
                0, full_tiles_end := len(rows) // tile_size * tile_size, tile_size
            ):
                yield from score_tile(rows[start : start + tile_size])
            buffer = (
                rows[full_tiles_end:].to_batches() if full_tiles_end < len(rows) else []
            )
        if buffer:
            yield from score_tile(pa.Table.from_batches(buffer))

    id_type = sorted_sets.dtypes[0][1]
    return sorted_sets.mapInArrow(
        score_partition,
        f"source {id_type}, target {id_type}, score bigint, is_true boolean",
    )


def _estimate_recall(pairs: DataFrame, sample_members: list, k: int) -> float:
    scores = defaultdict(lambda: ([], []))
    for row in _rank_distinct_pairs(
        pairs.filter(F.col("source").isin(sample_members)), k, "is_true"
    ).collect():
        scores[row.source][row.is_true].append(row.score)
    hits = [
        sum(score >= min(ground_truth) for score in retrieved)
        for retrieved, ground_truth in scores.values()
    ]
    return assured_recall(
        np.array(hits),
        np.array([len(ground_truth) for _, ground_truth in scores.values()]),
    )
