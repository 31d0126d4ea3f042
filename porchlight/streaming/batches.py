"""Run batch logic on each micro-batch with exactly-once semantics."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from porchlight.session import changed_settings
from porchlight.sources.scratch import holding_up_to
from porchlight.sources.store import Store, Transaction, until_committed

# Seconds between micro-batches. ``AVAILABLE_NOW`` processes all available data and then stops the query.
TriggerInterval = float | None
DEFAULT_TRIGGER_INTERVAL: TriggerInterval = 5.0
AVAILABLE_NOW: TriggerInterval = None

SMALL_BATCH_ROWS = 10_000
_SMALL_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.leafNodeDefaultParallelism": "1",
    "spark.sql.limit.initialNumPartitions": str(SMALL_BATCH_ROWS),
    "spark.sql.constraintPropagation.enabled": "false",
}

# Key of the progress marker that holds the name of a store's latest batch. Names sort in batch order within a stream.
BATCH_NAME = "batch"


def create_file_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader for new files of any age. By default, Spark skips files a week older than the newest."""
    reader = spark.readStream.schema(schema).option("maxFileAge", f"{1000 * 366}d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def create_stream_writer(
    stream_df: DataFrame, checkpoint: str, interval: TriggerInterval
) -> DataStreamWriter:
    """Create a stream writer that saves its offsets in ``checkpoint`` and resumes from them on restart."""
    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": f"{int(interval * 1000)} milliseconds"}
    )
    return stream_df.writeStream.option("checkpointLocation", str(checkpoint)).trigger(
        **trigger
    )


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str, int], None],
    checkpoint: str,
    interval: TriggerInterval,
) -> StreamingQuery:
    """Start a query that calls ``handler(batch, query_id, batch_id)`` for each micro-batch.

    Together, the two IDs uniquely identify a batch and are stable across replays.
    """
    query_id: Future[str] = Future()
    writer = create_stream_writer(stream_df, checkpoint, interval)
    query = writer.foreachBatch(
        lambda batch, batch_id: handler(batch, query_id.result(), batch_id)
    ).start()
    query_id.set_result(str(query.id))
    return query


@contextmanager
def planned_for(batch: DataFrame, count: int | None = None) -> Iterator[None]:
    """Skip adaptive query execution and scratch files for a small batch, where their overhead dominates the run time.

    Only the stream's own session is affected. Code in this context must filter every large table to the batch's keys
    before a shuffle.
    """
    is_small = (batch.count() if count is None else count) <= SMALL_BATCH_ROWS
    settings, max_in_memory_rows = (
        (_SMALL_BATCH_SETTINGS, SMALL_BATCH_ROWS) if is_small else ({}, 0)
    )
    with changed_settings(batch.sparkSession, settings), holding_up_to(
        max_in_memory_rows
    ):
        yield


def commit_each_batch(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Transaction], object],
    checkpoint: str,
    interval: TriggerInterval,
) -> StreamingQuery:
    """Process each batch in one transaction that also records its ID, so committed batches are skipped on replay."""

    @until_committed
    def commit_batch(batch: DataFrame, query_id: str, batch_id: int) -> None:
        last_batch_key = f"last_batch:{query_id}"
        with store.transaction(batch.sparkSession) as txn:
            if txn.marks.get(last_batch_key, -1) < batch_id:
                txn.marks |= {
                    last_batch_key: batch_id,
                    BATCH_NAME: f"{batch_id:012d}-{query_id}",
                }
                process_batch(batch, txn)

    return for_each_batch(stream_df, commit_batch, checkpoint, interval)
