"""Line numbering for log files, and detection of new files against the ingestion ledger.

A line id encodes the day and the line's position within that day, in the order the files were added to the ledger. File
names only supply the day and an initial ordering, so file numbers are unbounded and name collisions are harmless.

Spark reads a large file in blocks. In ``lines``, each ``line`` has a ``file``, a ``block_start`` and a
``reading_order``, which is consecutive within a block. Offsets are computed per block, so lines are never sorted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.operators.frames import lookup_join

FILE_NAME_PATTERN = r"access\.([0-9]{8})(?:\.([0-9]+))?\.log(?:\.gz)?"
# File metadata available from a directory listing.
FILE_VERSION_KEY = ("file", "n_bytes", "modified_ms")

# This leaves room for two trillion lines a day, and for every day up to the year 9999.
_DAY_SHIFT = 41
_BLOCK_KEY = ["file", "block_start"]
_LINE_HASH_EXPR = "xxhash64(line_no, line)"


def line_id(position_in_day: str) -> Column:
    """Build the line id from ``log_day`` and the line's one-based position within that day."""
    return F.expr(
        f"shiftleft(bigint(unix_date(log_day)), {_DAY_SHIFT}) + {position_in_day} AS line_id"
    )


def compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Return each block's minimum reading order (``first_read``) and its line offset in the file (``before``)."""
    blocks = lines.groupBy(*_BLOCK_KEY).agg(
        F.expr("count(*) AS size"), F.expr("min(reading_order) AS first_read")
    )
    offset_expr = (
        "sum(size) OVER (PARTITION BY file ORDER BY block_start) - size AS before"
    )
    return blocks.selectExpr(*_BLOCK_KEY, "first_read", offset_expr)


def with_line_numbers(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add a one-based ``line_no`` that numbers the given lines within each file."""
    return lines.join(blocks, _BLOCK_KEY).selectExpr(
        *lines.columns, "before + (reading_order - first_read) + 1 AS line_no"
    )


def summarize_files(
    numbered_lines: DataFrame, name_pattern: str = FILE_NAME_PATTERN
) -> DataFrame:
    """Return each file's ``n_lines``, content ``digest``, and the ``log_day`` and ``file_no`` from its ``file_name``.

    The regex must match the full name. Its first group captures the year, month and day digits, and an optional second
    group captures the file number. An invalid name gives a null day. ``head_digest`` excludes the last line.
    """
    pattern = F.lit(rf"\A(?:{name_pattern})\z()")
    day, number = (
        F.call_function("regexp_extract", "file_name", pattern, F.lit(group))
        for group in (1, 2)
    )
    by_file = numbered_lines.withColumn("hash", F.expr(_LINE_HASH_EXPR)).groupBy(
        *FILE_VERSION_KEY, "file_name"
    )
    files = by_file.agg(
        F.expr("count(*) AS n_lines"),
        F.expr("bit_xor(hash) AS digest"),
        F.expr("bit_xor(hash) ^ max_by(hash, line_no) AS head_digest"),
    )
    # Spark returns percent-encoded file names.
    files = files.withColumn(
        "file_name", F.expr("url_decode(replace(file_name, '+', '%2B'))")
    )
    return files.withColumns(
        {"day": F.regexp_replace(day, "[^0-9]", ""), "number": number}
    ).selectExpr(
        *files.columns,
        "date(try_to_timestamp(if(length(day) = 8, day, NULL), 'yyyyMMdd')) AS log_day",
        "try_cast(number AS bigint) AS file_no",
    )


def with_known_line_count(
    files: DataFrame, numbered_lines: DataFrame, previous_versions: DataFrame
) -> DataFrame:
    """Add ``n_known`` to :func:`summarize_files` output: the number of leading lines shared with the previous version.

    This covers all of the previous version's lines if it was appended to, all but the last if it ended with a partial
    line, and none if it was overwritten with different content.
    """
    if previous_versions.isEmpty():
        return files.withColumn("n_known", F.lit(0))
    hashes = numbered_lines.selectExpr("file", "line_no", f"{_LINE_HASH_EXPR} AS hash")
    by_file = lookup_join(hashes, previous_versions, ["file"]).groupBy(
        "file", "n_lines", "digest", "head_digest"
    )
    prefix_length = F.expr(
        """CASE WHEN bit_xor(hash) FILTER (WHERE line_no <= n_lines) = digest THEN n_lines
                WHEN bit_xor(hash) FILTER (WHERE line_no < n_lines) = head_digest THEN n_lines - 1 END AS n_known"""
    )
    return files.join(
        by_file.agg(prefix_length).select("file", "n_known"), "file", "left"
    ).fillna(0, ["n_known"])


def with_line_id_offsets(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``lines_before`` to :func:`summarize_files` output: the number of the day's ids assigned to earlier files.

    The offset is null for invalid file names and for duplicates. A duplicate has the same day, number and content as a
    file in the ledger or earlier in the batch, regardless of exact name, directory, compression or timestamp.
    """
    ingested = ledger.join(files, "log_day", "left_semi").drop("lines_before")
    all_files = files.unionByName(ingested, allowMissingColumns=True)
    dedup_rank = "row_number() OVER (PARTITION BY log_day, file_no, n_lines, digest ORDER BY file)"
    flagged = all_files.withColumn(
        "is_first", F.expr(f"log_day IS NOT NULL AND {dedup_rank} = 1")
    )
    window = "PARTITION BY log_day ORDER BY file IS NOT NULL, file_no, file"
    offset_expr = f"if(is_first, sum(if(is_first, n_lines, 0)) OVER ({window}) - n_lines, NULL) AS lines_before"
    return flagged.selectExpr(*files.columns, offset_expr).filter("file IS NOT NULL")
