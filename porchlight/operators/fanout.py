"""Salted joins for skewed data, where a few keys account for most of the rows.

A key with ``l`` rows on one side and ``r`` on the other produces ``l * r`` rows. Adaptive query execution detects skew
from input bytes and misses this fan-out, so skewed keys are found by counting rows and split into salt buckets.
"""

from collections.abc import Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from porchlight.operators.frames import estimate_task_count
from porchlight.session import task_count

# A key is skewed if it produces more rows than joining two full salt buckets would.
ROWS_PER_SALT_BUCKET = 1000
# Maximum number of keys to salt. Any other key produces under 1 / MAX_SKEWED_KEYS of the output and is not salted.
MAX_SKEWED_KEYS = 10_000


def count_rows_per_join_key(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return each join key with its input counts, ``left_rows`` and ``right_rows``, and its output ``joined_rows``."""
    combined = left.selectExpr(*on, "true AS is_left").union(
        right.selectExpr(*on, "false")
    )
    counts = combined.groupBy(*on).agg(
        F.expr("count_if(is_left) AS left_rows"),
        F.expr("count_if(!is_left) AS right_rows"),
    )
    return counts.selectExpr("*", "double(left_rows) * right_rows AS joined_rows")


def find_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    lane_rows: int = ROWS_PER_SALT_BUCKET,
) -> list[Row]:
    """Collect the :func:`count_rows_per_join_key` rows for a join's skewed keys, largest first."""
    skewed_keys = count_rows_per_join_key(left, right, on).filter(
        f"joined_rows > {lane_rows**2}"
    )
    return (
        skewed_keys.orderBy(F.desc("joined_rows"), *on).limit(MAX_SKEWED_KEYS).collect()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    lane_rows: int = ROWS_PER_SALT_BUCKET,
    heavy: Sequence[Row] | None = None,
) -> DataFrame:
    """Inner join two DataFrames, salting both sides to spread each skewed key over a grid of tasks.

    Each row of a skewed key is assigned one salt bucket on its own side and replicated to every bucket of the other
    side, so each matching pair is joined exactly once. ``lane_rows`` is the target number of rows per bucket. Both
    inputs are read twice unless the skewed keys are passed in ``heavy``.
    """
    spark = left.sparkSession
    heavy = find_skewed_keys(left, right, on, lane_rows) if heavy is None else heavy
    num_tasks = task_count(spark) if heavy else estimate_task_count(left)
    salt_cols = ["left_rows", "right_rows"] if heavy else []
    if heavy:
        bucket_counts = [
            {name: row[name] for name in on}
            | {side: min(ceil(row[side] / lane_rows), num_tasks) for side in salt_cols}
            for row in heavy
        ]
        salt_grid = F.broadcast(
            spark.createDataFrame(pa.Table.from_pylist(bucket_counts))
        )
        left = _salt_and_replicate(left, salt_grid, on, *salt_cols)
        right = _salt_and_replicate(right, salt_grid, on, *reversed(salt_cols))
    join_keys = [*on, *salt_cols]
    return (
        left.repartition(num_tasks, *join_keys)
        .join(right.repartition(num_tasks, *join_keys).hint("merge"), join_keys)
        .drop(*salt_cols)
    )


def _salt_and_replicate(
    rows: DataFrame, salt_grid: DataFrame, on: Sequence[str], salt_col: str, other: str
) -> DataFrame:
    with_bucket_counts = rows.join(salt_grid, list(on), "left").fillna(
        1, [salt_col, other]
    )
    salted = with_bucket_counts.withColumn(
        salt_col, F.pmod(F.xxhash64(*rows.columns), salt_col)
    )
    return salted.withColumn(other, F.expr(f"explode(sequence(0L, {other} - 1))"))
