"""Nightly score decay for a live profile store, run concurrently with streaming updates.

A decay takes effect when :func:`begin_night` commits its marker. Users are then decayed a few hash buckets per commit,
interleaved with micro-batch commits. If a micro-batch includes a user whose bucket is still pending, it decays that
user first and records having done so. Every user is therefore decayed exactly once, as of the marker commit, and
points added afterwards are not decayed.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.jobs.cells import DECAYED_THROUGH
from porchlight.jobs.layout import DECAYED_USERS, SCORES
from porchlight.jobs.publishing import publish
from porchlight.operators.decay import after_nights, validate_rates
from porchlight.operators.frames import union_all
from porchlight.operators.scoring import PROFILE_KEY
from porchlight.rules import DECAY_RATES, Rates
from porchlight.session import core_count
from porchlight.sources.keys import HashRange, Keys
from porchlight.sources.scratch import materialize
from porchlight.sources.store import Snapshot, Store, Transaction, until_committed

_PENDING_DECAY_KEY = "open_night"


class DecayProgress(NamedTuple):
    """Checkpoint of an in-progress decay covering ``count`` nights through ``day``.

    ``done`` of the ``buckets`` hash buckets are complete, and each commit processes up to ``step`` more.
    """

    day: str
    count: int
    rates: Rates
    buckets: int
    step: int
    done: int = 0

    def owed(
        self, users: DataFrame, snapshot: Snapshot, key_filter: Keys | HashRange
    ) -> DataFrame:
        """Return the rows of ``users`` whose ``user_id`` is still pending this decay."""
        decayed_df = (
            snapshot.read(DECAYED_USERS, key_filter)
            .filter(f"night >= DATE '{self.day}'")
            .toDF("user_id", "night")
        )
        pending_df = HashRange(self.done, self.buckets, self.buckets).narrow(
            users, "user_id"
        )
        return pending_df.join(decayed_df, "user_id", "left_anti")


def open_night(snapshot: Snapshot) -> DecayProgress | None:
    """Return the checkpoint of the in-progress decay, or ``None`` if there is none."""
    return (
        DecayProgress(*snapshot.marks[_PENDING_DECAY_KEY])
        if _PENDING_DECAY_KEY in snapshot.marks
        else None
    )


@until_committed
def start_decay_clock(store: Store, night: date) -> None:
    """Initialise the decay watermark to ``night`` if the store has never been decayed."""
    with store.transaction() as txn:
        txn.marks.setdefault(DECAYED_THROUGH, night.isoformat())


def _count_pending_nights(snapshot: Snapshot, night: date) -> int:
    watermark = snapshot.marks.get(DECAYED_THROUGH)
    return max((night - date.fromisoformat(watermark)).days, 0) if watermark else 1


@until_committed
def begin_night(
    store: Store, night: date, rates: Rates = DECAY_RATES, parts: int = 1
) -> int:
    """Start a decay covering every night since the last one, through ``night``, and return the number of nights.

    The decay is split into at least ``parts`` commits, each processing at most one bucket of scores per core.
    """
    if parts < 1:
        raise ValueError("a night has at least one part")
    if not _count_pending_nights(store.snapshot(), night):
        return 0
    with between_nights(store) as txn:
        if num_nights := _count_pending_nights(txn, night):
            bucket_counts = (
                segment.buckets for segment in txn.segments.get(SCORES.name, [])
            )
            num_buckets = max([1 << (parts - 1).bit_length(), *bucket_counts])
            step = min(core_count(txn.spark), num_buckets // parts)
            txn.marks[_PENDING_DECAY_KEY] = DecayProgress(
                night.isoformat(), num_nights, validate_rates(rates), num_buckets, step
            )
            txn.marks[DECAYED_THROUGH] = night.isoformat()
    return num_nights


@until_committed
def decay_part(store: Store) -> bool:
    """Decay the next range of pending buckets, publish their cells, and return whether any buckets remain."""
    with store.transaction() as txn:
        if decay := open_night(txn):
            hash_range = HashRange(
                decay.done, min(decay.done + decay.step, decay.buckets), decay.buckets
            )
            txn.upsert(
                SCORES,
                after_nights(
                    decay.owed(txn.read(SCORES, hash_range), txn, hash_range),
                    decay.count,
                    decay.rates,
                ),
            )
            publish(txn, hash_range, [SCORES])
            txn.marks[_PENDING_DECAY_KEY] = decay._replace(done=hash_range.stop)
            if hash_range.stop == decay.buckets:
                del txn.marks[_PENDING_DECAY_KEY]
    return _PENDING_DECAY_KEY in txn.marks


def resume_pending_decay(store: Store) -> None:
    """Run the in-progress decay, if any, to completion, resuming from its last checkpoint."""
    while decay_part(store):
        pass


def apply_nightly_decay(
    store: Store, night: date, rates: Rates = DECAY_RATES, parts: int = 1
) -> int:
    """Decay all scores once per night since the last decay, through ``night``, and return the number of nights."""
    num_nights = begin_night(store, night, rates, parts)
    resume_pending_decay(store)
    return num_nights


@until_committed
def decay_user(store: Store, user_id: str, rates: Rates = DECAY_RATES) -> None:
    """Decay one user's scores and cells once, independently of the nightly decay. No-op for an unknown user."""
    user_keys = Keys(store.spark.range(1).select(F.lit(user_id)), count=1)
    with store.transaction() as txn:
        if not txn.read(SCORES, user_keys).isEmpty():
            update_scores(
                txn, user_keys, lambda scores_df: after_nights(scores_df, 1, rates)
            )
            publish(txn, user_keys)


def update_scores(
    txn: Transaction, audience: Keys, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply any pending decay to the scores of the users in ``audience``, then upsert the output of ``transform``."""
    scores_df = txn.read(SCORES, audience)
    decay = open_night(txn)
    if not decay:
        txn.upsert(SCORES, transform(scores_df))
        return
    pending_df = decay.owed(audience.values.toDF("user_id"), txn, audience)
    pending_df = txn.upsert(
        DECAYED_USERS,
        pending_df.selectExpr("user_id AS row_key", f"DATE '{decay.day}' AS night"),
    )
    flagged_df = scores_df.join(
        pending_df.selectExpr("row_key AS user_id", "true AS is_owed"),
        "user_id",
        "left",
    )
    before_after_df = after_nights(
        flagged_df.selectExpr("*", "score AS held"), decay.count, decay.rates
    )
    current_df = materialize(
        before_after_df.selectExpr(
            *PROFILE_KEY, "if(is_owed, score, held) AS score", "is_owed"
        )
    )
    updated_df = materialize(transform(current_df.drop("is_owed")))
    decayed_df = current_df.filter("is_owed").drop("is_owed")
    txn.upsert(
        SCORES,
        union_all(updated_df, decayed_df.join(updated_df, PROFILE_KEY, "left_anti")),
    )


@contextmanager
def between_nights(store: Store) -> Iterator[Transaction]:
    """Yield a transaction with no pending decay, completing any in-progress decay first."""
    while True:
        with store.transaction() as txn:
            if not open_night(txn):
                yield txn
                return
        resume_pending_decay(store)
