"""Ingest new text files from a directory and reprocess files that change after being read.

Spark's file source tracks files by path and processes each path once. It misses the rest of a file that was listed
while empty or partially copied, as well as a file that replaces an earlier one. Each batch therefore also compares the
directory listing with the recorded sizes and modification times, and rereads the files that differ.

The stream is used only for file discovery. If it read the contents, it would rescan all files in a batch once for
each path that contains a glob character, such as ``notes[1].txt``.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.jobs.layout import FILE_VERSIONS
from porchlight.sources.files import LOG_PARQUET_OPTIONS, Folder
from porchlight.sources.scratch import materialize
from porchlight.sources.store import Transaction
from porchlight.streaming.batches import BATCH_NAME, create_file_reader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_METADATA_EXPRS = (
    "_metadata.file_path AS file",
    "_metadata.file_size AS n_bytes",
    "unix_millis(_metadata.file_modification_time) AS modified_ms",
)


def stream_new_file_metadata(
    spark: SparkSession, input_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream ``(file, n_bytes, modified_ms)`` for new files, oldest first, without opening them."""
    return (
        create_file_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch)
        .load(input_dir, "binaryFile")
        .selectExpr(*_FILE_METADATA_EXPRS)
    )


def read_new_and_changed_files(
    batch: DataFrame, input_dir: str, txn: Transaction
) -> DataFrame:
    """Read all lines from the files in a :func:`stream_new_file_metadata` batch and from files changed since last read.

    A replayed batch must include the same lines, since its output may already be published. The first attempt's reread
    lines, even if there are none, are therefore saved under the batch name in the store's ``reread`` subdirectory.
    """
    new_file_mtimes = dict(batch.select("file", "modified_ms").distinct().collect())
    lines_df = materialize(
        _read_file_lines(txn.spark, input_dir, list(new_file_mtimes)),
        **LOG_PARQUET_OPTIONS,
    )
    if not txn.holds(FILE_VERSIONS):
        return lines_df
    store_dir = txn.folder
    state_dir = f"reread/{txn.marks[BATCH_NAME]}"
    if not store_dir.exists(state_dir):
        _clear_committed_batch_state(store_dir)
        staging_dir = store_dir.new_name("reread/_draft-")
        if changed_paths := _find_changed_paths(new_file_mtimes, input_dir, txn):
            _read_file_lines(txn.spark, input_dir, changed_paths).write.options(
                **LOG_PARQUET_OPTIONS
            ).parquet(store_dir / staging_dir)
        else:
            store_dir.write_text(f"{staging_dir}/_SUCCESS", "")
        store_dir.publish(staging_dir, state_dir)
    return (
        lines_df.union(
            txn.spark.read.schema(lines_df.schema).parquet(store_dir / state_dir)
        )
        if store_dir.visible(state_dir)
        else lines_df
    )


def _read_file_lines(
    spark: SparkSession, input_dir: str, paths: list[str]
) -> DataFrame:
    """Read lines from the given files. The filter is pushed down to the file listing, so no other file is opened."""
    location_exprs = "_metadata.file_name", "_metadata.file_block_start AS block_start"
    lines_df = spark.read.text(input_dir, lineSep="\n").selectExpr(
        "value AS line", *_FILE_METADATA_EXPRS, *location_exprs
    )
    return lines_df.filter(F.col("file").isin(paths)).withColumn(
        "reading_order", F.monotonically_increasing_id()
    )


def _clear_committed_batch_state(store_dir: Folder) -> None:
    """Delete the state saved for this run's committed batches. ``Folder.discard`` rejects state from other runs."""
    for batch_name in store_dir.visible("reread"):
        with suppress(PermissionError):
            store_dir.discard(f"reread/{batch_name}")


def _find_changed_paths(
    new_file_mtimes: dict[str, int], input_dir: str, txn: Transaction
) -> list[str]:
    """Return files whose size or modification time has changed since they were read, excluding this batch's new files.

    A file that was empty when read has no recorded version. Spark processes files oldest first, so any unrecorded file
    older than a file in this batch has already been consumed and is treated as changed.
    """
    listing_df = txn.spark.read.load(
        input_dir, "binaryFile", ignoreMissingFiles=True
    ).selectExpr(*_FILE_METADATA_EXPRS)
    ingested_df = txn.read(FILE_VERSIONS).selectExpr(
        "file", "n_bytes AS read_bytes", "modified_ms AS read_ms"
    )
    was_consumed = F.col("modified_ms") < max(new_file_mtimes.values(), default=0)
    is_changed = F.coalesce(
        F.expr("n_bytes != read_bytes OR modified_ms != read_ms"), was_consumed
    )
    changed_df = (
        listing_df.filter("n_bytes > 0")
        .join(ingested_df, "file", "left")
        .filter(is_changed)
    )
    return [
        file
        for (file,) in changed_df.select("file").collect()
        if file not in new_file_mtimes
    ]
