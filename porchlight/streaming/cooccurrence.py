"""Incrementally update co-occurrence matrices as history files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from porchlight.jobs.layout import MEMBERSHIPS, PAIRS
from porchlight.operators import cooccurrence, history
from porchlight.sources.keys import Keys
from porchlight.sources.scratch import materialize
from porchlight.sources.store import Store, Transaction
from porchlight.streaming.batches import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    commit_each_batch,
)


def start_cooccurrence(
    lines: DataFrame,
    store: Store,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain one matrix per feed from a ``(feed, line)`` stream, upserting the pairs changed by each batch.

    Only a user's first view of an item generates pairs, so the total work across batches equals one full run.
    """

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        views = history.clean(batch).selectExpr(
            "feed", "user_id AS basket", "item_id AS member"
        )
        views = materialize(views.distinct())
        existing_views = txn.read(MEMBERSHIPS, Keys(views.select("basket")))
        new_views = txn.append(
            MEMBERSHIPS, views.join(existing_views, views.columns, "left_anti")
        )
        existing_pairs = txn.read(
            PAIRS, Keys(new_views.union(existing_views).select("member"))
        ).withColumnRenamed("shared", "held")
        increments = cooccurrence.compute_pair_increments(
            new_views, existing_views, ["feed"]
        ).join(existing_pairs, list(PAIRS.key), "left")
        txn.upsert(
            PAIRS,
            increments.selectExpr(*PAIRS.key, "shared + coalesce(held, 0) AS shared"),
        )

    return commit_each_batch(lines, store, process_batch, checkpoint, interval)


def read_matrices(store: Store) -> DataFrame:
    """Return the full symmetric matrices as ``(feed, item_id, other_id, co_count)`` rows."""
    pairs = cooccurrence.symmetrize_pairs(store.read(PAIRS))
    return pairs.selectExpr(
        "feed", "member AS item_id", "other AS other_id", "shared AS co_count"
    )
