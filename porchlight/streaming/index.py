"""Incrementally update the index of own listings from a stream of listing versions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from porchlight.jobs.index import own_rows
from porchlight.jobs.layout import OWN_INDEX
from porchlight.operators import listings
from porchlight.operators.frames import get_latest_records, drop_stale_records
from porchlight.sources.keys import Keys
from porchlight.sources.scratch import materialize
from porchlight.sources.store import Store, Transaction
from porchlight.sources.tables import Tables
from porchlight.streaming.batches import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    commit_each_batch,
)


def start_index_stream(
    versions: DataFrame,
    tables: Tables,
    index: Store,
    checkpoint: str,
    interval: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Upsert ``inventory`` rows that may arrive out of order. An older version never overwrites a newer one."""

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        latest = materialize(
            get_latest_records(
                listings.filter_changed_since(batch, None), ["id"], "updated_at"
            )
        )
        existing = txn.read(OWN_INDEX, Keys(latest.select("id")))
        txn.upsert(
            OWN_INDEX,
            drop_stale_records(
                own_rows(tables, latest), existing, OWN_INDEX.key, "updated_at"
            ),
        )

    return commit_each_batch(versions, index, process_batch, checkpoint, interval)
