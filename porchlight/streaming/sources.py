"""Streaming readers for input files, and access log sources backed by tables, completed or tailed files, and topics."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.jobs.layout import FILE_POSITIONS, FILE_VERSIONS, LOG_FILES
from porchlight.operators import log_files as files
from porchlight.operators import messages
from porchlight.operators.frames import union_all
from porchlight.session import run_concurrently
from porchlight.sources.files import LOG_PARQUET_OPTIONS
from porchlight.sources.growing_files import BLOCK_BYTES, read_tail_stream
from porchlight.sources.scratch import materialize
from porchlight.sources.store import Snapshot, Transaction
from porchlight.sources.tables import SCHEMAS
from porchlight.sources.text import FEED_OF_FILE
from porchlight.streaming.batches import create_file_reader
from porchlight.streaming.changed_files import (
    stream_new_file_metadata,
    read_new_and_changed_files,
)
from porchlight.streaming.delivery import (
    IS_UNTAGGED,
    deduplicate_messages,
    assign_line_ids_by_offset,
    release_complete_shipments,
)
from porchlight.streaming.topics import EARLIEST, Feed, Subscription

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogSource:
    """An access log stream and a function that extracts new ``(line_id, log_day, line)`` rows from each batch.

    ``received`` records its progress in the same transaction as the batch's output, so the two commit atomically.
    Lines read from text files also include ``file_no`` and ``line_no``.
    """

    stream: DataFrame
    received: Callable[[DataFrame, Transaction], DataFrame]


class LogPosition(NamedTuple):
    """The position of the next line to deliver: its file's date and its 1-based line number."""

    day: date = date.min
    line_no: int = 1

    @property
    def marks(self) -> dict[str, str | int]:
        return {"start_day": self.day.isoformat(), "start_line": self.line_no}

    def unless_saved(self, snapshot: Snapshot) -> "LogPosition":
        """Return the start position saved in the snapshot, falling back to this one."""
        metadata = self.marks | snapshot.marks
        return LogPosition(
            date.fromisoformat(metadata["start_day"]), metadata["start_line"]
        )

    def reached(self) -> Column:
        """Return a predicate for rows whose ``log_day`` and ``line_no`` are at or after this position."""
        return F.expr(
            f"log_day > DATE '{self.day}' OR log_day = DATE '{self.day}' AND line_no >= {self.line_no}"
        )


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table from a Parquet file or a directory of incoming Parquet files, oldest file first."""
    # The file source requires a directory or a glob, and braces turn any name into a glob.
    parent, slash, name = str(path).rstrip("/").rpartition("/")
    return create_file_reader(spark, SCHEMAS[table], files_per_batch).parquet(
        f"{parent}{slash}{{{name}}}"
    )


def read_history_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``(feed, line)`` rows from text files arriving in ``<folder>/<feed>/`` or ``<folder>/feed=<feed>/``."""
    lines = create_file_reader(spark, "value string", files_per_batch).text(
        str(folder), recursiveFileLookup=True
    )
    return lines.selectExpr(f"{FEED_OF_FILE} AS feed", "value AS line")


def log_source_from_table(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> LogSource:
    """Create a log source from Parquet files that already contain line ids."""
    return LogSource(
        read_table_stream(spark, path, "access_log", files_per_batch),
        lambda batch, _: batch,
    )


def log_source_from_topic(
    spark: SparkSession, topic: Feed, subscription: Subscription, in_order: bool = True
) -> LogSource:
    """Create a log source that processes each topic message exactly once; see :mod:`~porchlight.streaming.delivery`.

    The topic may mix shipper messages with untagged messages from other producers, with any key or none. With
    ``in_order``, shipper messages are emitted as complete shipments. Malformed messages are quarantined in the
    consumer's store.
    """

    def process_tagged(tagged: DataFrame, txn: Transaction) -> DataFrame:
        if not in_order:
            return deduplicate_messages(tagged, txn)
        if topic.delivers_whole(subscription):
            return tagged
        return release_complete_shipments(
            tagged, txn, joined_late=subscription.start != EARLIEST
        )

    def extract_new_lines(batch: DataFrame, txn: Transaction) -> DataFrame:
        untagged_count, total_count = batch.selectExpr(
            f"count_if({IS_UNTAGGED})", "count(*)"
        ).first()
        parts = (
            [assign_line_ids_by_offset(batch.filter(IS_UNTAGGED), topic.name, txn)]
            if untagged_count
            else []
        )
        if untagged_count < total_count:
            parts.append(process_tagged(batch.filter(f"NOT ({IS_UNTAGGED})"), txn))
        return union_all(*map(messages.unpack, parts or [batch])).drop(
            "message_id", "place"
        )

    return LogSource(topic.stream(spark, subscription), extract_new_lines)


def warn_of_file(name: str, lines: int) -> None:
    log.warning(
        "passed over %s (%d lines): its name gives no day, or it copies a file that was taken",
        name,
        lines,
    )


def log_files(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    name_pattern: str = files.FILE_NAME_PATTERN,
    report: Callable[[str, int], None] = warn_of_file,
) -> LogSource:
    """The log from finished text files in a folder or glob, named like ``access.20240301.log`` or ``….07.log``.

    Each file is entered in a ledger in the reader's store, which gives its lines their ids. So a file arrives once
    however old it is, however high its number, and even if another has the same day and number. Only a line feed ends
    a line.

    A file that changes after it was read is taken up again when the next file appears. If it has grown, only its new
    lines arrive, and a line that was cut short comes once more, whole. If it was replaced, all its lines arrive. For
    files that are meant to grow, :func:`log_tail` waits neither for the next file nor lets half a line through.

    ``name_pattern`` is described at :func:`~porchlight.operators.log_files.described`. A file that does not fit it, or
    that copies one in the ledger, is given to ``report`` with its number of lines and stays where it is. ``report``
    may raise to stop the stream.
    """

    def extract_new_lines(batch: DataFrame, txn: Transaction) -> DataFrame:
        lines = read_new_and_changed_files(batch, str(folder), txn)
        numbered = files.with_line_numbers(
            lines, materialize(files.compute_block_offsets(lines))
        )
        summaries = materialize(files.summarize_files(numbered, name_pattern))
        previous_versions = txn.read(FILE_VERSIONS).join(summaries, "file", "left_semi")
        pending_files = files.with_known_line_count(
            summaries, numbered, previous_versions
        ).filter("n_lines > n_known")
        entries = materialize(
            files.with_line_id_offsets(pending_files, txn.read(LOG_FILES))
        )
        for skipped in entries.filter("lines_before IS NULL").toLocalIterator():
            report(skipped.file_name, skipped.n_lines)
        new_entries = entries.filter("lines_before IS NOT NULL")
        run_concurrently(
            txn.spark,
            lambda: txn.append(LOG_FILES, new_entries),
            lambda: txn.upsert(FILE_VERSIONS, summaries),
        )
        new_lines = numbered.join(new_entries, "file").filter("line_no > n_known")
        return new_lines.select(
            files.line_id("lines_before + line_no"),
            "log_day",
            "line",
            "file_no",
            "line_no",
        )

    return LogSource(
        stream_new_file_metadata(spark, str(folder), files_per_batch), extract_new_lines
    )


def log_source_from_tail(
    spark: SparkSession,
    pattern: str,
    start: LogPosition = LogPosition(),
    block_bytes: int = BLOCK_BYTES,
) -> LogSource:
    """The log from one file a day, such as ``/logs/access.%Y%m%d.log``, line by line while it is being written.

    A line arrives once its line feed is there. The reader's store keeps how many bytes and lines of each file have
    passed, so no line comes twice even if the stream's checkpoint is lost. ``start`` counts only the first time.
    """

    def extract_new_lines(batch: DataFrame, txn: Transaction) -> DataFrame:
        effective_start = start.unless_saved(txn)
        txn.marks |= effective_start.marks
        # Small enough to broadcast: one position per day.
        saved_positions = txn.read(FILE_POSITIONS)
        with_positions = batch.join(
            F.broadcast(saved_positions), "log_day", "left"
        ).fillna(0, ["n_bytes", "n_lines"])
        lines = materialize(
            with_positions.filter("end_byte > n_bytes").withColumn(
                "file", F.col("log_day")
            ),
            **LOG_PARQUET_OPTIONS,
        )
        new_positions = lines.groupBy("log_day").agg(
            F.max("end_byte"), F.expr("max(n_lines) + count(*)")
        )
        txn.replace(
            FILE_POSITIONS,
            saved_positions.join(new_positions, "log_day", "left_anti").union(
                new_positions
            ),
        )

        numbered = files.with_line_numbers(
            lines, materialize(files.compute_block_offsets(lines))
        )
        new_lines = numbered.withColumn("line_no", F.expr("n_lines + line_no")).filter(
            effective_start.reached()
        )
        columns = (
            "log_day",
            "string(line) AS line",
            "bigint(NULL) AS file_no",
            "line_no",
        )
        return new_lines.select(files.line_id("line_no"), *map(F.expr, columns))

    return LogSource(
        read_tail_stream(spark, pattern, start.day, block_bytes), extract_new_lines
    )
