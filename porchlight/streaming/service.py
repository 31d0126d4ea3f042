"""The live profile service: runs the log shipper, profile stream and nightly decay concurrently on one store."""

import time
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql.streaming import StreamingQuery

from porchlight.functions.tokens import TokenCipher
from porchlight.jobs.index import local_now
from porchlight.jobs.layout import ALL_TABLES
from porchlight.jobs.nights import apply_nightly_decay, start_decay_clock
from porchlight.rules import DECAY_RATES, POINTS, Points, Rates
from porchlight.sources.store import Store
from porchlight.sources.tables import Tables
from porchlight.streaming.batches import DEFAULT_TRIGGER_INTERVAL
from porchlight.streaming.logs import start_shipper
from porchlight.streaming.profiles import start_profile_stream
from porchlight.streaming.sources import LogSource, log_source_from_topic
from porchlight.streaming.topics import EARLIEST, Subscription, Topic


@dataclass
class ProfileService:
    """Context manager that runs the shipper and profile streams. Each batch reads the current state of ``tables``.

    The decay commits in chunks interleaved with the batches, so neither blocks for long or overwrites the other. With
    ``publish_cells``, both also keep the store's JSON cells up to date for the app. ``batch_size`` limits how much the
    profile stream reads from the topic per batch.
    """

    source: LogSource
    topic: Topic
    tables: Tables
    cipher: TokenCipher
    store: Store
    checkpoints: str
    interval: float = DEFAULT_TRIGGER_INTERVAL
    points: Points = field(default_factory=lambda: POINTS)
    rates: Rates = field(default_factory=lambda: DECAY_RATES)
    publish_cells: bool = True
    batch_size: int | None = None
    _queries: list[StreamingQuery] = field(default_factory=list, init=False, repr=False)

    def __enter__(self) -> "ProfileService":
        with ExitStack() as on_failure:
            on_failure.callback(self.stop)
            self._queries.append(self._start_shipper())
            self._queries.append(self._start_scoring())
            on_failure.pop_all()
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def _start_shipper(self) -> StreamingQuery:
        return start_shipper(
            self.source,
            self.topic,
            f"{self.checkpoints}/shipper",
            interval=self.interval,
        )

    def _start_scoring(self) -> StreamingQuery:
        checkpoint = f"{self.checkpoints}/profiles"
        topic_source = log_source_from_topic(
            self.store.spark,
            self.topic,
            Subscription(checkpoint, EARLIEST, self.batch_size),
        )
        stream_args = (
            topic_source,
            self.tables,
            self.cipher,
            self.store,
            checkpoint,
            self.interval,
            self.points,
        )
        return start_profile_stream(
            *stream_args, report_changes=True, publish_cells=self.publish_cells
        )

    def stop(self) -> None:
        """Stop both streams. An interrupted batch is reprocessed on restart."""
        while self._queries:
            self._queries.pop().stop()

    def catch_up(self) -> None:
        """Block until all available log files have been shipped and scored."""
        for query in self._queries:
            query.processAllAvailable()

    def end_day(self, day: date) -> int:
        """Decay all profiles for the night after ``day`` and any earlier missed nights; return the number of nights."""
        return apply_nightly_decay(self.store, day, self.rates)

    def serve(self, today: Callable[[], date] = lambda: local_now().date()) -> None:
        """Block until a stream stops, and raise its exception if it failed.

        On each date rollover, decay the profiles and compact the store. No decay is applied on the first start.
        """
        queries = list(self._queries)
        while queries and all(query.isActive for query in queries):
            yesterday = today() - timedelta(days=1)
            start_decay_clock(self.store, yesterday)
            if self.end_day(yesterday):
                self.store.compact(ALL_TABLES)
            time.sleep(self.interval)
        for query in queries:
            if error := query.exception():
                raise error
