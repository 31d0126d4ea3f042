"""Exact deduplication by deterministic labelling (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted and labelled by rank. Adjacent labels are then paired and
relabelled in the same way, level by level, until each document has one label. Two documents end with the same label
at the same level if and only if their bytes are equal. Hashes are used only for partitioning, never to test equality,
so a collision cannot merge different texts. Everything here runs in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from porchlight.llm.corpus import get_unique_doc_texts, staged, materialize_with_cleanup
from porchlight.operators.frames import lookup_join, union_all

BLOCK_BYTES = 2048
# Values are sorted within this many hash buckets; a label combines the bucket and the rank within it.
LABEL_BUCKETS = 1 << 24
# To avoid skew, a block with more copies than this is labelled once and joined back instead of sorting every copy.
FREQUENT_BLOCK_THRESHOLD = 100
# Maximum number of frequent block hashes to broadcast. Any other block is under 1 / MAX_FREQUENT_BLOCKS of the total.
MAX_FREQUENT_BLOCKS = 100_000


def find_exact_duplicates(
    docs: DataFrame, keep_last: bool = False, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group identical texts and mark the smallest id in each group as kept, or the largest if ``keep_last`` is set.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size`` and ``kept``. A null text is treated as
    empty. Null and duplicate ids are handled as in :func:`~porchlight.llm.corpus.deduplicate_by_key`, and an empty
    input returns no rows. Each doubling of a long text's length adds one level.
    """
    labels = assign_content_labels(docs, block_bytes)
    keep_id = (F.max if keep_last else F.min)("doc_id")
    groups = labels.groupBy("level", "name").agg(
        keep_id.alias("keep_id"), F.count("*").alias("group_size")
    )
    members = lookup_join(labels, groups, ["level", "name"])
    return members.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )


def assign_content_labels(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each ``doc_id`` with its final label (``name``) and ``level``, which identify its text within this table."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")

    def label_all_levels() -> DataFrame:
        levels = [
            staged(
                _label_blocks(
                    _split_into_blocks(get_unique_doc_texts(docs), block_bytes)
                )
            )
        ]
        max_width = levels[0].agg(F.max("width")).first()[0] or 1
        for _ in range((max_width - 1).bit_length()):
            levels.append(
                staged(
                    _label_by_join(_pair_adjacent_labels(levels[-1]), ["left", "right"])
                )
            )
        final_labels = [
            df.filter("width = 1").withColumn("level", F.lit(level))
            for level, df in enumerate(levels)
        ]
        return union_all(*final_labels).select("doc_id", "level", "name")

    return materialize_with_cleanup(docs.sparkSession, label_all_levels)


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each ``block`` with its index (``place``) and block count (``width``). Empty text is one empty block."""
    with_width = docs.selectExpr(
        "doc_id",
        "binary(text) AS bytes",
        f"int(greatest(ceil(octet_length(text) / {block_bytes}), 1)) AS width",
    )
    exploded = with_width.selectExpr("*", "explode(sequence(0, width - 1)) AS place")
    return exploded.selectExpr(
        "doc_id",
        "place",
        "width",
        f"substring(bytes, place * {block_bytes} + 1, {block_bytes}) AS block",
    )


def _label_blocks(blocks: DataFrame) -> DataFrame:
    """Label blocks with a single shuffle of their bytes. Frequent blocks get odd labels and the rest get even labels."""
    hashed = blocks.withColumn("hash", F.xxhash64("block"))
    counts = (
        hashed.groupBy("hash").count().filter(f"count > {FREQUENT_BLOCK_THRESHOLD}")
    )
    frequent_hashes = F.broadcast(
        staged(
            counts.orderBy(F.desc("count"), "hash")
            .limit(MAX_FREQUENT_BLOCKS)
            .select("hash")
        )
    )
    rare_labels = _label_by_rank(
        hashed.join(frequent_hashes, "hash", "left_anti"), ["block"]
    )
    frequent_labels = _label_by_join(
        hashed.join(frequent_hashes, "hash", "left_semi"), ["block"]
    )
    return union_all(
        rare_labels.selectExpr("doc_id", "place", "width", "2 * name AS name"),
        frequent_labels.selectExpr("doc_id", "place", "width", "2 * name + 1 AS name"),
    )


def _pair_adjacent_labels(labels: DataFrame) -> DataFrame:
    """Pair adjacent labels in documents that have more than one. An unpaired label is padded with 0, a reserved value."""
    grouped = labels.filter("width > 1").groupBy(
        "doc_id",
        F.expr("int(place DIV 2) AS pair"),
        F.expr("int((width + 1) DIV 2) AS width"),
    )
    pairs = grouped.agg(
        F.expr("max(IF(place % 2 = 0, name, 0)) AS left"),
        F.expr("max(IF(place % 2 = 1, name, 0)) AS right"),
    )
    return pairs.withColumnRenamed("pair", "place")


def _label_by_rank(rows: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    bucketed = rows.withColumn(
        "bucket", F.pmod(F.xxhash64(*value_cols), F.lit(LABEL_BUCKETS))
    )
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy(*value_cols))
    return bucketed.withColumn(
        "name", rank.cast("long") * LABEL_BUCKETS + F.col("bucket")
    )


def _label_by_join(rows: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Rank each distinct value once and join the labels back, which avoids skew from frequently repeated values."""
    labels = _label_by_rank(rows.select(*value_cols).distinct(), value_cols)
    return lookup_join(rows, labels, value_cols).select(
        "doc_id", "place", "width", "name"
    )
