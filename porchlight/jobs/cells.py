"""Updates to a stored cell table: writes, deletes, profile export and nightly decay."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.jobs.layout import CELLS, DECAYED_USERS
from porchlight.operators import cells, decay, profile_cells
from porchlight.operators.frames import drop_stale_records, upserted
from porchlight.rules import DECAY_RATES, LOCAL_TIMEZONE, Rates
from porchlight.sources.store import Store

DECAYED_THROUGH = "decayed_through"
# Flags a store whose profile cells are derived from its typed profile tables.
PUBLISHES_CELLS = "publishes_cells"


def with_write_timestamp(cells_df: DataFrame) -> DataFrame:
    """Set ``written_at`` to the current time in the tables' local time zone."""
    return cells_df.withColumn(
        "written_at",
        F.convert_timezone(None, F.lit(LOCAL_TIMEZONE), F.localtimestamp()),
    )


def merge_writes(writes_df: DataFrame, store: Store) -> None:
    """Merge timestamped, possibly out-of-order writes, keeping the latest ``written_at`` for each cell."""

    def merge(existing_df: DataFrame) -> DataFrame:
        updates_df = drop_stale_records(
            cells.current(writes_df), existing_df, cells.CELL_KEY, "written_at"
        )
        return upserted(existing_df, updates_df, cells.CELL_KEY)

    with store.transaction() as txn:
        txn.rewrite(CELLS, writes_df.select("row_key"), merge)


def upsert_cells(cells_df: DataFrame, store: Store) -> None:
    """Upsert one value per cell with the current timestamp, skipping cells whose value is unchanged."""
    with store.transaction() as txn:
        changed_df = cells_df.join(
            txn.read(CELLS), [*cells.CELL_KEY, "cell_value"], "left_anti"
        )
        txn.upsert(CELLS, with_write_timestamp(changed_df))


def delete(deletes_df: DataFrame, store: Store) -> None:
    """Delete the requested cells. A request with an empty ``col_family`` deletes the whole row."""
    with store.transaction() as txn:
        txn.rewrite(
            CELLS,
            deletes_df.select("row_key"),
            lambda existing_df: cells.without(existing_df, deletes_df),
        )


def decay_profiles(
    store: Store, night: date, rates: Rates = DECAY_RATES, user_id: str | None = None
) -> None:
    """Apply one night's decay to the tag and need cells of all users, or of one user. Other cells are unchanged.

    Idempotent: completed nights are recorded in the same commit, so no user is decayed twice for the same night.
    """
    with store.transaction() as txn:
        if PUBLISHES_CELLS in txn.marks:
            raise ValueError(
                "the profile stream would undo this decay; use jobs.nights on a live store"
            )
        if txn.marks.get(DECAYED_THROUGH, "") >= night.isoformat():
            return
        processed_users_df = txn.read(DECAYED_USERS).filter(F.col("night") >= night)
        pending_df = txn.read(CELLS).join(processed_users_df, "row_key", "left_anti")
        if user_id is None:
            txn.marks[DECAYED_THROUGH] = night.isoformat()
        else:
            pending_df = pending_df.filter(F.col("row_key") == user_id)
            txn.upsert(
                DECAYED_USERS,
                pending_df.select("row_key", F.lit(night).alias("night")).distinct(),
            )
        decayed_df = decay.after_nights(profile_cells.read_scores(pending_df), 1, rates)
        txn.upsert(CELLS, with_write_timestamp(profile_cells.write_scores(decayed_df)))
