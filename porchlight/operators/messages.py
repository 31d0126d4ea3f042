"""Pack log lines into topic messages and unpack them again.

A message stores its newline-joined lines in ``value`` and their ids in ``line_ids``. Its ``key`` is the day plus the
first line id, which distributes a day across all topic partitions. Messages sent in one batch carry the batch id
(``shipment``) and its total line count. Messages from a text file also carry the ``file_no`` and their
``first_line_no`` in that file. Messages from other producers are *headerless*: just a value and an arbitrary key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.functions.times import parse_date
from porchlight.session import task_count
from porchlight.sources.scratch import materialize

HEADER_SCHEMA = "line_ids array<bigint>, shipment string, shipment_lines bigint, file_no bigint, first_line_no bigint"
MESSAGE_SCHEMA = f"key string, value string, {HEADER_SCHEMA}"
MAX_LINES_PER_MESSAGE = 2000

# Why a headerless message cannot be split into lines; null for valid messages.
ERROR_REASON_EXPR = "CASE WHEN value IS NULL THEN 'no value' WHEN NOT is_valid_utf8(value) THEN 'not UTF-8' END"

# Lines are sorted within ranges of 2**_RANGE_BITS ids, so even a very large daily file is distributed across tasks.
_RANGE_BITS = 17
# Approximate number of lines a task can sort without spilling.
LINES_PER_TASK = 250_000


def pack(
    lines: DataFrame, batch_id: str, max_lines: int = MAX_LINES_PER_MESSAGE
) -> DataFrame:
    """Deterministically pack lines into messages of 1 to ``max_lines`` consecutive lines from the same file.

    Input without ``file_no`` and ``line_no`` is treated as one file per day.
    """
    if max_lines < 1:
        raise ValueError("a message holds at least one line")
    if "line_no" not in lines.columns:
        lines = lines.selectExpr(
            "*", "bigint(NULL) AS file_no", "bigint(NULL) AS line_no"
        )
    bucketed = lines.selectExpr(
        "*",
        "line_id - line_no AS file",
        f"shiftright(line_id, {_RANGE_BITS}) AS id_range",
    )
    keys = "log_day", "file", "file_no", "id_range"
    if (line_count := lines.count()) > LINES_PER_TASK * task_count(lines.sparkSession):
        bucketed = bucketed.repartition(line_count // LINES_PER_TASK, *keys)
    chunk_id = F.expr(
        f"(row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY line_id) - 1) DIV {max_lines}"
    )
    sorted_lines = F.expr("sort_array(collect_list(struct(line_id, line))) AS lines")
    chunks = (
        bucketed.withColumn("run", chunk_id)
        .groupBy(*keys, "run")
        .agg(sorted_lines, F.expr("min(line_no) AS first_line_no"))
    )
    return chunks.withColumn("shipment", F.lit(batch_id)).selectExpr(
        "concat(log_day, '/', lines[0].line_id) AS key",
        "array_join(lines.line, chr(10)) AS value",
        "lines.line_id AS line_ids",
        "shipment",
        f"{line_count}L AS shipment_lines",
        "file_no",
        "first_line_no",
    )


def unpack(messages: DataFrame, *carried: str) -> DataFrame:
    """Explode messages into one row per line: ``(line_id, log_day, line, message_id, place, file_no, line_no)``.

    ``place`` is the one-based position in the message. Missing metadata, such as the day when the key has no date, is
    null. The ``carried`` columns are passed through at the end.
    """
    with_day = messages.withColumn("day", F.substring_index("key", "/", 1)).withColumn(
        "log_day", parse_date("day")
    )
    metadata_columns = "log_day", "key", "file_no", "first_line_no", *carried
    arrays = with_day.selectExpr(
        *metadata_columns,
        "split(value, chr(10)) AS line",
        "coalesce(line_ids, array()) AS line_id",
    )
    return arrays.selectExpr(
        *metadata_columns, "posexplode(arrays_zip(line_id, line))"
    ).selectExpr(
        "col.line_id",
        "log_day",
        "col.line",
        "key AS message_id",
        "pos + 1 AS place",
        "file_no",
        "first_line_no + pos AS line_no",
        *carried,
    )


def get_latest_deliveries(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate :func:`unpack` output by ``keys``, returning the ``line`` with the highest id and ``n_deliveries``.

    The keys are counted separately, so line text is shuffled only for lines delivered more than once.
    """
    lines = unpack(messages).select(*keys, "line", "line_id")
    duplicate_keys = lines.groupBy(*keys).count().filter("count > 1")
    duplicate_keys = materialize(
        duplicate_keys.selectExpr(*(f"{name} AS _{name}" for name in keys))
    )
    join_condition = [F.expr(f"{name} <=> _{name}") for name in keys]
    duplicates = lines.join(duplicate_keys, join_condition, "left_semi").groupBy(*keys)
    latest = duplicates.agg(
        F.expr("max_by(line, line_id) AS line"), F.expr("count(*) AS n_deliveries")
    )
    return latest.union(
        lines.join(duplicate_keys, join_condition, "left_anti").selectExpr(
            *keys, "line", "1L"
        )
    )


def assign_id_ranges(headerless_messages: DataFrame, first_id: int) -> DataFrame:
    """Assign each message a range of line ids, ``first_id`` to ``last_id``, in ``partition`` and ``offset`` order.

    Only message positions and sizes are sorted, with each topic partition handled by a single task.
    """
    sizes = headerless_messages.selectExpr(
        "partition", "offset", "size(split(value, chr(10))) AS size"
    )
    totals = sizes.groupBy("partition").agg(F.expr("sum(size) AS total"))
    start_ids = totals.selectExpr(
        "partition",
        f"{first_id}L + sum(total) OVER (ORDER BY partition) - total AS start",
    )
    running_totals = sizes.withColumn(
        "through", F.expr("sum(size) OVER (PARTITION BY partition ORDER BY offset)")
    )
    return running_totals.join(start_ids, "partition").selectExpr(
        "partition",
        "offset",
        "start + through - size AS first_id",
        "start + through - 1 AS last_id",
    )
