"""DataFrame utilities shared by the operators."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from porchlight.session import core_count, task_count
from porchlight.sources.keys import Keys
from porchlight.sources.scratch import materialize

# A 64-bit id is split into three radix digits; these are the bit widths of the lower two.
_RADIX_BITS = (18, 23)
# Tiled work uses at most this multiple of the default task count; beyond that, a task processes several tiles.
_TILE_WAVES = 16
_BYTES_PER_TASK = 8 << 20
_TINY_INPUT_BYTES = 256 << 10
# monotonically_increasing_id() stores the row position in this many low bits and the partition id above them.
_ROW_POSITION_BITS = 33


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count for a stage that expands its input: at least one per core, scaling with input size."""
    num_cores = core_count(rows.sparkSession)
    max_tasks = task_count(rows.sparkSession)
    return (
        num_cores
        if num_cores == max_tasks
        else min(
            max(num_cores, _estimate_size_bytes(rows) // _BYTES_PER_TASK), max_tasks
        )
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few splits to use all cores. Large and tiny inputs are not shuffled."""
    num_cores = core_count(df.sparkSession)
    should_repartition = (
        _TINY_INPUT_BYTES < _estimate_size_bytes(df) < num_cores * _BYTES_PER_TASK // 4
    )
    return df.repartition(num_cores) if should_repartition else df


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a column's expression into every downstream filter on it, but not across a generator.
    """
    fields = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(fields)))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with few rows per key, allowing Spark to split the hot keys.

    Adaptive query execution skips skew handling when a join shares its partitioning with an adjacent aggregate.
    Adding the key's hash to the join keys gives the join its own shuffles. Key types must match on both sides.
    """
    key_hash = f"xxhash64({', '.join(on)}) AS _fingerprint"
    left = rows.selectExpr("*", key_hash)
    right = lookup.selectExpr("*", key_hash)
    return left.join(right, [*on, "_fingerprint"], how).drop("_fingerprint")


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a table to a superset of the rows that match the single-column ``keys`` DataFrame.

    This avoids shuffling a whole large table when a small batch is left-joined to it. A table that is small enough
    to broadcast, or smaller than the keys, is returned unfiltered.
    """
    if (
        size_bytes := _estimate_size_bytes(table)
    ) <= table.sparkSession._jconf.autoBroadcastJoinThreshold():
        return table
    key_filter = Keys(keys)
    return (
        table
        if key_filter.outweigh(size_bytes)
        else key_filter.narrow(table, *keys.columns)
    )


def repartition_by_tile(rows: DataFrame, tiles: int) -> DataFrame:
    """Repartition by the ``tile`` id. Tiles are assigned round-robin, since hashing would load tasks unevenly."""
    return rows.repartitionById(
        min(max(tiles, 1), _TILE_WAVES * task_count(rows.sparkSession)), "tile"
    )


def in_tiles(rows: DataFrame, tiles: int) -> GroupedData:
    """Repartition with :func:`repartition_by_tile` and group by ``tile``."""
    return repartition_by_tile(rows, tiles).groupBy("tile")


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` column.

    For ``k`` up to 1000, Spark applies the limit map-side, which shrinks skewed groups before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("rank", row_number).filter(F.col("rank") <= k)


def with_group_row_number(
    rows: DataFrame, group_cols: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Add a 0-based row number per group, ordered by ``id_col``, a 64-bit id that is unique within the group.

    A window over the whole group would sort it in one task. Instead, rows are numbered within id ranges, and each
    range is offset by the cumulative count of the preceding ranges. Window size is bounded by one radix digit's range.
    """
    with_range = rows.withColumn("_range", F.shiftright(id_col, _RADIX_BITS[0]))
    range_sizes = with_range.groupBy(*group_cols, "_range").agg(
        F.count("*").alias("_size")
    )
    range_sizes = range_sizes.withColumn(
        "_region", F.shiftright("_range", _RADIX_BITS[1])
    )
    regions = range_sizes.groupBy(*group_cols, "_region").agg(
        F.sum("_size").alias("_size")
    )
    regions = regions.select(
        *group_cols,
        "_region",
        _count_preceding_rows(group_cols, "_region").alias("_base"),
    )
    offsets = range_sizes.join(regions, [*group_cols, "_region"]).select(
        *group_cols,
        "_range",
        (
            F.col("_base") + _count_preceding_rows([*group_cols, "_region"], "_range")
        ).alias("_start"),
    )
    numbered = with_range.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*group_cols, "_range").orderBy(id_col)),
    )
    position = F.col("_start") + F.col(output_col) - 1
    return numbered.join(offsets, [*group_cols, "_range"]).select(
        *rows.columns, position.alias(output_col)
    )


def _count_preceding_rows(group_cols: Sequence[str], order_by: str) -> Column:
    return F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy(order_by)
    ) - F.col("_size")


def build_ordinal_mapping(rows: DataFrame, column: str) -> DataFrame:
    """Map each distinct value of a column to a 0-based ``ordinal``, a compact order-preserving surrogate key."""
    sorted_values = rows.select(column).distinct().orderBy(column)
    indexed = materialize(
        sorted_values.withColumn("_id", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn(
        "_part", F.shiftright("_id", _ROW_POSITION_BITS).cast("int")
    )
    partition_sizes = dict(indexed.groupBy("_part").count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    ordinal = F.get(F.lit(offsets), "_part") + F.col("_id") % (1 << _ROW_POSITION_BITS)
    return indexed.select(
        column,
        ordinal.cast("int" if offsets[-1] < 1 << 31 else "bigint").alias("ordinal"),
    )


def get_latest_records(rows: DataFrame, key: Sequence[str], time_col: str) -> DataFrame:
    """Return the latest row per key by ``time_col``. The other columns break ties, so the result is deterministic."""
    value_cols = [name for name in rows.columns if name not in (*key, time_col)]
    latest = rows.groupBy(*key).agg(
        F.max(F.struct(time_col, *value_cols)).alias("_newest")
    )
    return latest.select(
        *(name if name in key else f"_newest.{name}" for name in rows.columns)
    )


def upserted(stored: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``stored`` with ``rows`` upserted by ``key``."""
    return stored.join(rows, list(key), "left_anti").unionByName(rows)


def drop_stale_records(
    rows: DataFrame, stored: DataFrame, key: Sequence[str], time_col: str
) -> DataFrame:
    """Drop rows for which ``stored`` has a newer record with the same key."""
    key_conditions = [
        F.col(f"incoming.{name}") == F.col(f"held.{name}") for name in key
    ]
    is_stale = F.col(f"held.{time_col}") > F.col(f"incoming.{time_col}")
    return rows.alias("incoming").join(
        stored.alias("held"), [*key_conditions, is_stale], "left_anti"
    )
