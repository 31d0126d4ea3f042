"""Exactly-once processing of an at-least-once topic, using state committed atomically with each batch's output.

There is no watermark, so late messages are always accepted and duplicates are detected at any age. Shipper messages
are deduplicated by line id, since they may be resent under new offsets. Untagged messages are deduplicated by partition
and offset only: identical lines at two offsets count twice, and an offset delivered twice counts once.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.jobs.layout import (
    RECEIVED_MESSAGES,
    RECEIVED_OFFSETS,
    UNREADABLE_MESSAGES,
    WAITING_MESSAGES,
)
from porchlight.operators import messages
from porchlight.operators.frames import union_all
from porchlight.operators.id_runs import encode_id_runs, with_membership_flags
from porchlight.session import run_concurrently
from porchlight.sources.files import LOG_PARQUET_OPTIONS
from porchlight.sources.keys import Keys
from porchlight.sources.scratch import materialize
from porchlight.sources.store import Transaction

log = logging.getLogger(__name__)

IS_UNTAGGED = "line_ids IS NULL OR value IS NULL"

_POSITION_COLUMNS = ["partition", "offset"]
# Line ids for untagged messages start here, below the id range of any daily log file.
_FIRST_UNTAGGED_ID = -(1 << 62)
_NEXT_UNTAGGED_ID_KEY = "next_bare_line_id"
_LAST_RELEASED_SHIPMENT_KEY = "released_shipment"


def deduplicate_messages(tagged: DataFrame, txn: Transaction) -> DataFrame:
    """Deduplicate shipper messages within the batch and against those already received.

    Raises ``ValueError`` if two different messages share an id, since dropping either as a duplicate would lose its
    lines. This happens when two shippers write to the topic or a shipper has lost its ledger.

    Only ids and digests are compared, so payloads are neither shuffled nor copied when a batch has no duplicates.
    """
    hashed = tagged.selectExpr(
        "*", "line_ids[0] AS first_line_id", "xxhash64(value) AS digest"
    )
    batch_keys = materialize(hashed.select(*RECEIVED_MESSAGES.types))
    distinct_keys = batch_keys.distinct()
    existing_keys = txn.read(
        RECEIVED_MESSAGES, Keys(batch_keys.select("first_line_id"))
    )
    new_keys = txn.append(
        RECEIVED_MESSAGES,
        distinct_keys.join(existing_keys, distinct_keys.columns, "left_anti"),
    )
    if (
        conflict := new_keys.union(existing_keys)
        .groupBy("first_line_id")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"different messages start at line id {conflict.first_line_id}; a topic takes one shipper"
        )
    if new_keys.count() < batch_keys.count():
        hashed = materialize(
            hashed.join(new_keys, "first_line_id", "left_semi").dropDuplicates(
                distinct_keys.columns
            ),
            **LOG_PARQUET_OPTIONS,
        )
    return hashed.select(*WAITING_MESSAGES.types)


def assign_line_ids_by_offset(
    untagged: DataFrame, topic: str, txn: Transaction
) -> DataFrame:
    """Deduplicate a topic's untagged messages by partition and offset, and assign line ids to the new ones.

    Ids increase by partition, offset and position in the message, and across batches. Malformed messages are instead
    quarantined in :data:`~porchlight.jobs.layout.UNREADABLE_MESSAGES`, once each and with the error reason.
    """
    min_offsets = untagged.groupBy("partition").agg(F.expr("min(offset) AS lowest"))
    seen_offsets = txn.read(RECEIVED_OFFSETS).filter(F.col("topic") == topic)
    seen_offsets = seen_offsets.join(min_offsets, "partition").filter(
        "last_id >= lowest"
    )
    flagged = with_membership_flags(
        untagged.groupBy(_POSITION_COLUMNS).count(),
        "offset",
        seen_offsets,
        {"is_known": "true"},
        ["partition"],
    )
    new_offsets = materialize(flagged.filter("NOT is_known"))
    # Split off messages duplicated within the batch so that only their payloads are sorted.
    unique, duplicated = (
        untagged.join(
            new_offsets.filter(f"count {condition}"), _POSITION_COLUMNS, "left_semi"
        )
        for condition in ("= 1", "> 1")
    )
    new_messages = union_all(
        unique, duplicated.dropDuplicates(_POSITION_COLUMNS)
    ).withColumn("reason", F.expr(messages.ERROR_REASON_EXPR))
    new_messages = materialize(new_messages, **LOG_PARQUET_OPTIONS)
    valid = new_messages.filter("reason IS NULL")
    first_id = txn.marks.get(_NEXT_UNTAGGED_ID_KEY, _FIRST_UNTAGGED_ID)

    def quarantine_malformed() -> None:
        if count := (malformed := new_messages.filter("reason IS NOT NULL")).count():
            txn.append(UNREADABLE_MESSAGES, malformed)
            log.warning("set %d unreadable messages aside", count)

    id_ranges, *_ = run_concurrently(
        txn.spark,
        lambda: materialize(messages.assign_id_ranges(valid, first_id)),
        lambda: txn.append(
            RECEIVED_OFFSETS,
            encode_id_runs(new_messages, "offset", ["partition"]).withColumn(
                "topic", F.lit(topic)
            ),
        ),
        quarantine_malformed,
    )
    txn.marks[_NEXT_UNTAGGED_ID_KEY] = id_ranges.selectExpr(
        f"coalesce(max(last_id) + 1, {first_id}L)"
    ).first()[0]
    numbered = valid.join(id_ranges, _POSITION_COLUMNS).withColumn(
        "line_ids", F.sequence("first_id", "last_id")
    )
    return numbered.select(*WAITING_MESSAGES.types)


def release_complete_shipments(
    tagged: DataFrame, txn: Transaction, joined_late: bool = False
) -> DataFrame:
    """Apply :func:`deduplicate_messages`, return the messages of complete shipments and buffer the rest in the store.

    A shipment's messages span the topic's partitions and can arrive out of order. Buffering until all have arrived
    lets a consumer process their lines in log order.

    To avoid buffering indefinitely, an incomplete shipment is released with a warning once a later one is complete.
    So is the consumer's first shipment if ``joined_late`` is set. Late messages of a released shipment are not buffered.
    """
    buffered = materialize(
        union_all(deduplicate_messages(tagged, txn), txn.read(WAITING_MESSAGES))
    )
    missing_counts = materialize(
        buffered.groupBy("shipment").agg(
            F.expr("max(shipment_lines) - sum(size(line_ids)) AS missing")
        )
    )
    oldest, latest_complete = missing_counts.selectExpr(
        "min(shipment)", "max(if(missing > 0, NULL, shipment))"
    ).first()
    last_released = max(
        txn.marks.get(_LAST_RELEASED_SHIPMENT_KEY) or (joined_late and oldest) or "",
        latest_complete or "",
    )
    txn.marks[_LAST_RELEASED_SHIPMENT_KEY] = last_released

    incomplete = missing_counts.filter("missing > 0")
    for shipment, missing in incomplete.filter(
        F.col("shipment") <= last_released
    ).toLocalIterator():
        log.warning(
            "released a part of shipment %s without %d of its lines", shipment, missing
        )
    pending = incomplete.filter(F.col("shipment") > last_released)
    txn.replace(WAITING_MESSAGES, buffered.join(pending, "shipment", "left_semi"))
    return buffered.join(pending, "shipment", "left_anti").select(
        *WAITING_MESSAGES.types
    )
