"""Queries that stream all available access log data and return the stored output.

``files_per_batch`` splits a multi-file log into micro-batches, oldest file first.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from porchlight.functions.tokens import TokenCipher
from porchlight.jobs.layout import CITY_DEMANDS, GATES, RAW_LOG, SCORES, SEEN
from porchlight.operators import messages
from porchlight.plans.defaults import SAMPLE_CIPHER, create_scratch_store
from porchlight.plans.profiles import create_store_from_cells
from porchlight.sources.scratch import new_scratch_path
from porchlight.sources.tables import load_folder_tables, table_path
from porchlight.streaming import logs, profiles
from porchlight.streaming.batches import AVAILABLE_NOW
from porchlight.streaming.sources import LogPosition, LogSource, log_source_from_table
from porchlight.streaming.topics import FolderTopic


def _create_log_source(
    spark: SparkSession, folder: str, files_per_batch: int | None
) -> LogSource:
    return log_source_from_table(
        spark, table_path(folder, "access_log"), files_per_batch
    )


def _single_run_options(spark: SparkSession) -> dict:
    return {"checkpoint": new_scratch_path(spark, "offsets"), "interval": AVAILABLE_NOW}


def publish_and_read_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Publish the log to a topic and return each published line with its message and its position in that message."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    logs.start_shipper(
        _create_log_source(spark, folder, files_per_batch),
        topic,
        **_single_run_options(spark)
    ).awaitTermination()
    return messages.unpack(topic.read(spark)).drop("file_no", "line_no")


def ingested_lines(
    spark: SparkSession,
    folder: str,
    position: LogPosition = LogPosition(date(2024, 2, 27), 21),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the log into a raw table, resuming from a saved position."""
    store = create_scratch_store(spark, "raw-log")
    logs.save_position(store, position)
    logs.start_ingest(
        _create_log_source(spark, folder, files_per_batch),
        store,
        **_single_run_options(spark)
    ).awaitTermination()
    return store.read(RAW_LOG)


def streamed_profile(
    spark: SparkSession,
    folder: str,
    cipher: TokenCipher = SAMPLE_CIPHER,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the profile stream over the full log and return the updated profiles."""
    store = create_store_from_cells(spark, folder, SCORES, SEEN, CITY_DEMANDS, GATES)
    source = _create_log_source(spark, folder, files_per_batch)
    tables = load_folder_tables(spark, folder)
    profiles.start_profile_stream(
        source, tables, cipher, store, **_single_run_options(spark)
    ).awaitTermination()
    return store.read(SCORES)


def opened_gates(
    spark: SparkSession,
    folder: str,
    cipher: TokenCipher = SAMPLE_CIPHER,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the request that triggers visit and link scoring for each previously unscored (user, source, day)."""
    store = create_store_from_cells(spark, folder, GATES)
    source = _create_log_source(spark, folder, files_per_batch)
    profiles.start_gate_stream(
        source, cipher, store, **_single_run_options(spark)
    ).awaitTermination()
    return store.read(GATES).filter("line_id IS NOT NULL")


def changed_users(
    spark: SparkSession,
    folder: str,
    cipher: TokenCipher = SAMPLE_CIPHER,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return each (user, city) pair whose profile changed, with the number of requests that changed it."""
    store = create_store_from_cells(spark, folder, SEEN, CITY_DEMANDS, GATES)
    source = _create_log_source(spark, folder, files_per_batch)
    tables = load_folder_tables(spark, folder)
    profiles.start_profile_stream(
        source,
        tables,
        cipher,
        store,
        points=None,
        report_changes=True,
        **_single_run_options(spark)
    ).awaitTermination()
    return profiles.read_profile_changes(store)
