"""Stream the access log from files to a topic or raw table, and unpack topic messages back into lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from porchlight.jobs.layout import FILE_LENGTHS, RAW_LOG, RELAYED_LOG
from porchlight.operators import access_log, messages
from porchlight.operators.frames import with_group_row_number
from porchlight.session import run_concurrently
from porchlight.sources.store import Store, Transaction
from porchlight.streaming.batches import (
    BATCH_NAME,
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    commit_each_batch,
    create_stream_writer,
)
from porchlight.streaming.sources import (
    LogPosition,
    LogSource,
    log_source_from_tail,
    log_source_from_topic,
)
from porchlight.streaming.topics import Feed, Subscription, Topic

# How often to poll a tailed file for new lines.
POLL_INTERVAL_SECONDS = 3.0


def start_shipper(
    source: LogSource,
    topic: Topic,
    checkpoint: str,
    run_length: int = messages.MAX_LINES_PER_MESSAGE,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
    ledger: Store | None = None,
) -> StreamingQuery:
    """Publish log lines as they arrive. The read position advances only after publishing.

    The ``ledger`` tracks which files, or how much of each, have been published. By default it is stored under
    ``checkpoint``. Storing it elsewhere lets a shipper resume with a new checkpoint without resending anything.
    """

    def publish_batch(batch: DataFrame, txn: Transaction) -> None:
        shipment = txn.marks[BATCH_NAME]
        topic.publish(
            messages.pack(source.received(batch, txn), shipment, run_length), shipment
        )

    ledger = ledger or Store(source.stream.sparkSession, f"{checkpoint}/ledger")
    return commit_each_batch(source.stream, ledger, publish_batch, checkpoint, interval)


def start_follower(
    pattern: str,
    topic: Topic,
    position_store: Store,
    start: LogPosition = LogPosition(),
    run_length: int = messages.MAX_LINES_PER_MESSAGE,
    pause: TriggerInterval = POLL_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Publish each line of daily files, such as ``/logs/access.%Y%m%d.log``, as soon as it is complete."""
    source = log_source_from_tail(
        position_store.spark, pattern, start.unless_saved(position_store.snapshot())
    )
    return start_shipper(
        source,
        topic,
        position_store.folder / "checkpoint",
        run_length,
        pause,
        position_store,
    )


def start_relay(
    topic: Feed,
    store: Store,
    subscription: Subscription,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append each line of a topic to a raw table exactly once, with its file, line number and line id.

    A backfill from that table sees the same ids for shipper lines as a profile stream reading the topic.
    """
    source = log_source_from_topic(store.spark, topic, subscription, in_order=False)

    def append_batch(batch: DataFrame, txn: Transaction) -> None:
        txn.append(RELAYED_LOG, source.received(batch, txn))

    return commit_each_batch(
        source.stream, store, append_batch, subscription.checkpoint, interval
    )


def start_line_splitter(
    stream: DataFrame,
    output_path: str,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append the non-empty lines of a message stream to a Parquet directory as ``(log_day, line, is_request)``.

    Restarts add no duplicates, but duplicate messages in the topic are kept; :func:`start_relay` deduplicates them.
    """
    lines = access_log.with_log_fields(messages.unpack(stream).filter("line != ''"))
    return create_stream_writer(
        lines.select("log_day", "line", "is_request"), checkpoint, interval
    ).start(str(output_path), "parquet")


def save_position(store: Store, position: LogPosition) -> None:
    """Save the start position for :func:`start_ingest`. Earlier lines are treated as already delivered."""
    with store.transaction() as txn:
        txn.marks |= position.marks


def start_ingest(
    source: LogSource,
    store: Store,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append the log to a raw table with per-file line numbers, starting at the saved position.

    The store tracks the number of lines processed per file, so a file may span several batches.
    """

    def ingest_batch(batch: DataFrame, txn: Transaction) -> None:
        start = LogPosition().unless_saved(txn)
        lines = source.received(batch, txn).filter(f"log_day >= DATE '{start.day}'")
        previous_counts = txn.read(FILE_LENGTHS)
        numbered = with_group_row_number(lines, ["log_day"], "line_id", "place").join(
            previous_counts, "log_day", "left"
        )
        numbered = numbered.withColumn(
            "line_no", F.expr("coalesce(n_lines, 0) + place + 1")
        )
        counts_by_day = (
            lines.selectExpr("log_day", "1L AS n_lines")
            .union(previous_counts)
            .groupBy("log_day")
        )
        run_concurrently(
            txn.spark,
            lambda: txn.append(RAW_LOG, numbered.filter(start.reached())),
            lambda: txn.replace(
                FILE_LENGTHS, counts_by_day.agg(F.expr("sum(n_lines) AS n_lines"))
            ),
        )

    return commit_each_batch(source.stream, store, ingest_batch, checkpoint, interval)
