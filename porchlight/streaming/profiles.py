"""Incrementally update profiles from the request stream.

Requests are applied in ``line_id`` order within a batch, and batches in arrival order. State is kept in a profile
store rather than in Spark's streaming state, because it is shared with the batch jobs and the nightly decay, and
because arbitrarily late requests must still count, which rules out a watermark.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from porchlight.functions.tokens import TokenCipher
from porchlight.jobs.layout import CHANGED_USERS, GATES
from porchlight.jobs.nights import update_scores
from porchlight.jobs.profiles import extract_activity, remember, enable_publishing
from porchlight.jobs.publishing import CellPublisher
from porchlight.jobs.scored_lines import Lines
from porchlight.operators import access_log, activity
from porchlight.rules import POINTS, Points
from porchlight.sources.keys import Keys
from porchlight.sources.scratch import materialize
from porchlight.sources.store import Store, Transaction
from porchlight.sources.tables import Tables
from porchlight.streaming.batches import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    commit_each_batch,
    planned_for,
)
from porchlight.streaming.sources import LogSource

log = logging.getLogger(__name__)


def start_profile_stream(
    source: LogSource,
    tables: Tables,
    cipher: TokenCipher,
    store: Store,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
    points: Points | None = POINTS,
    report_changes: bool = False,
    publish_cells: bool = False,
) -> StreamingQuery:
    """Score each batch's searches, views, likes, demands, visits and links, and commit the results atomically.

    Line ids already scored in this store by any job are skipped. Safe to run concurrently with the nightly decay.

    With ``report_changes``, each commit also records the changed users and cities; see :func:`read_profile_changes`.
    If ``points`` is ``None``, no scores are stored, but changes can still be reported.

    With ``publish_cells``, each commit also rewrites the changed users' JSON cells in the same store, which may
    initially contain only cells. Once enabled for a store, publishing stays enabled.
    """
    if publish_cells:
        enable_publishing(store)

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        received = Lines.of(
            source.received(batch, txn).selectExpr(
                "line_id", "make_valid_utf8(line) AS line"
            )
        )
        with planned_for(received.rows, received.count):
            unscored = received.unscored(txn)
            if unscored.count < received.count:
                log.warning(
                    "passed over %d lines whose ids were scored before",
                    received.count - unscored.count,
                )
            if unscored.count:
                score_lines(unscored, txn)

    def score_lines(lines: Lines, txn: Transaction) -> None:
        batch_activity = extract_activity(lines, tables, cipher, txn)

        def add_points() -> None:
            if points is not None:
                update_scores(
                    txn,
                    batch_activity.audience,
                    lambda profile: activity.applied_to(
                        profile, batch_activity, tables, points
                    ),
                )

        def record_changes() -> None:
            if report_changes:
                changed = activity.changed_users(batch_activity)
                txn.append(
                    CHANGED_USERS, changed.withColumn("version", F.lit(txn.version + 1))
                )

        publisher = CellPublisher(
            txn,
            batch_activity.audience,
            activity.get_triggering_requests(batch_activity).select("user_id"),
        )
        remember(
            txn,
            batch_activity,
            add_points,
            record_changes,
            partial(lines.record, txn),
            then=publisher.prepare,
        )
        publisher.finish()

    return commit_each_batch(source.stream, store, process_batch, checkpoint, interval)


def read_profile_changes(store: Store, version: int = 0) -> DataFrame:
    """Return the users and cities whose profiles changed after store ``version`` and need refreshed suggestions."""
    return (
        store.read(CHANGED_USERS)
        .filter(F.col("version") > version)
        .groupBy("user_id", "city_id")
        .agg(
            F.expr("sum(n_requests) AS n_requests"),
            F.expr("min(first_line_id) AS first_line_id"),
            F.expr("max(last_line_id) AS last_line_id"),
        )
    )


def start_gate_stream(
    source: LogSource,
    cipher: TokenCipher,
    store: Store,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Record the request that may trigger visit and link scoring, once per user, source and day.

    Intended for external scoring; the profile stream records its own gates.
    """

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        requests = access_log.extract_valid_requests(
            source.received(batch, txn), cipher
        )
        first_requests = materialize(
            requests.groupBy("user_id", "event_day").agg(
                F.expr("min(line_id) AS line_id")
            )
        )
        existing_gates = txn.read(GATES, Keys(first_requests.select("user_id")))
        txn.append(
            GATES, activity.opened_gates(first_requests, existing_gates, "line_id")
        )

    return commit_each_batch(source.stream, store, process_batch, checkpoint, interval)
