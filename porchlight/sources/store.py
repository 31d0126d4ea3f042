"""A transactional store that commits Parquet tables and progress markers atomically.

Plain Parquet has no ``MERGE`` and no atomic overwrite, so every write goes to a new directory called a *segment*. A
versioned commit file, published last, lists the current segments and progress markers (``marks``)::

    <store>/_commits/000000000007/commit.json
    <store>/<table>/segment=000000000007-<random>/[bucket=<n>/]part-*.parquet

If a job fails midway, the last commit remains readable. Large segments are partitioned into hash buckets. Batch jobs
join their changes to the affected buckets and rewrite them (copy-on-write). That is too expensive for micro-batches,
which read only their own keys and append only the changed rows (merge-on-read).
"""

import json
import threading
import time
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from copy import copy
from dataclasses import dataclass
from functools import wraps
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.sources.files import (
    LOG_PARQUET_OPTIONS,
    NO_SUCCESS_FILE_OPTIONS,
    Folder,
)
from porchlight.sources.keys import MAX_BUCKETS, HashRange, Keys
from porchlight.sources.scratch import scratch_scope

COMMITS_DIR = "_commits"
BUCKET_BYTES = 32 << 20
# A write compacts this many similarly sized segments, unless they are large enough to delay it; see ``Store.compact``.
SEGMENTS_PER_MERGE = 8
MAX_MERGE_BYTES = 64 << 20
# Changed keys are hashed into this many slots to bound the broadcast size.
CHANGE_SLOTS = 1 << 23
RETENTION_SECONDS = 6 * 3600
MAX_COMMIT_ATTEMPTS = 10

_FILE_VERSION_EXPR = (
    "bigint(left(substring_index(_metadata.file_path, '/segment=', -1), 12))"
)


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. None of the failed transaction's writes are visible, so it is safe to retry."""


def until_committed(job: Callable) -> Callable:
    """Retry a single-transaction function on commit conflicts, for up to ``MAX_COMMIT_ATTEMPTS`` total attempts."""

    @wraps(job)
    def run_with_retries(*args: object, **kwargs: object) -> object:
        for _ in range(MAX_COMMIT_ATTEMPTS - 1):
            with suppress(ConcurrentCommitError):
                return job(*args, **kwargs)
        return job(*args, **kwargs)

    return run_with_retries


@dataclass(frozen=True)
class Table:
    """A stored table definition. Tables with a primary key support upserts; those without support appends.

    Key columns must not be null. ``found_by`` is the column used for lookups and bucketing. ``of_log_lines`` enables
    stronger compression for log text.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    found_by: str | None = None
    of_log_lines: bool = False

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(" ", 1) for column in self.schema.split(", "))

    def buckets_for(self, size: int) -> int:
        return (
            min(1 << (size // BUCKET_BYTES).bit_length(), MAX_BUCKETS)
            if self.found_by
            else 1
        )


class Segment(NamedTuple):
    """A data directory with its size in bytes and bucket count. If ``held`` is set, only those buckets are current."""

    folder: str
    size: int
    buckets: int = 1
    held: list[int] | None = None

    @property
    def current(self) -> set[int]:
        return set(self.held or range(self.buckets))


class Snapshot:
    """A view of the store as of one commit."""

    def __init__(self, spark: SparkSession, folder: Folder, version: int):
        self.spark = spark
        self.version = version
        self._folder = folder
        commit = (
            json.loads(folder.read_text(f"{_commit_path(version)}/commit.json"))
            if version
            else {}
        )
        self.marks: dict[str, str | int | Sequence] = commit.get("marks", {})
        self.segments = {
            name: [Segment(*s) for s in entries]
            for name, entries in commit.get("tables", {}).items()
        }

    @property
    def folder(self) -> Folder:
        return self._folder

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot."""
        return table.name in self.segments

    def read(self, table: Table, keys: Keys | HashRange | None = None) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it has never been written.

        If ``keys`` is given, other buckets are pruned and rows are filtered at the scan, before any shuffle.
        """
        segments = self.segments.get(table.name, [])
        deltas = segments[1:]
        if (
            keys
            or not table.key
            or _have_disjoint_buckets(segments)
            or 2 * _size(deltas) > segments[0].size
        ):
            return _select_live_rows(table, self._latest(table, segments, keys))
        # From the large base segment, shuffle only the rows that share a hash slot with a changed key.
        slot = f"pmod(xxhash64({', '.join(table.key)}), {CHANGE_SLOTS})"
        base_df = self._scan(table, segments[:1])
        delta_df = self._scan(table, deltas)
        slots_df = F.broadcast(delta_df.selectExpr(f"{slot} AS _slot").distinct())
        in_slot = F.expr(f"{slot} = _slot")
        merged_df = _newest(
            table, base_df.join(slots_df, in_slot, "left_semi").union(delta_df)
        )
        return _select_live_rows(
            table, base_df.join(slots_df, in_slot, "left_anti")
        ).union(_select_live_rows(table, merged_df))

    def _scan(
        self, table: Table, segments: Sequence[Segment], keys: Keys | None = None
    ) -> DataFrame:
        schema = f"{table.schema}{', deleted boolean' if table.key else ''}"
        paths = [
            path
            for segment in segments
            if segment.size
            for path in self._paths(segment, keys)
        ]
        if not paths:
            empty_expr = (
                f"inline(CAST(array() AS array<struct<{schema}, _version bigint>>))"
            )
            return self.spark.range(1).selectExpr(empty_expr).limit(0)
        df = self.spark.read.load(paths, "parquet", schema, recursiveFileLookup=True)
        df = df.selectExpr("*", f"{_FILE_VERSION_EXPR} AS _version")
        return keys.narrow(df, table.found_by) if keys else df

    def _paths(self, segment: Segment, keys: Keys | None) -> list[str]:
        if segment.buckets == 1 or not (keys or segment.held):
            return [self._folder / segment.folder]
        bucket_ids = ",".join(
            map(
                str,
                (
                    segment.current & keys.buckets(segment.buckets)
                    if keys
                    else segment.current
                ),
            )
        )
        return (
            self._folder.matching(f"{segment.folder}/bucket={{{bucket_ids}}}")
            if bucket_ids
            else []
        )

    def _latest(
        self, table: Table, segments: Sequence[Segment], keys: Keys | None = None
    ) -> DataFrame:
        df = self._scan(table, segments, keys)
        return (
            _newest(table, df)
            if table.key and not _have_disjoint_buckets(segments)
            else df
        )


class Transaction(Snapshot):
    """A snapshot that accepts one write per table and updates to ``marks``.

    Reads return the state as of the start of the transaction. Writes return the inserted or updated rows,
    and ``touched`` records those rows along with the deleted keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        version: int,
        compacting: Sequence[Segment] = (),
    ):
        super().__init__(spark, folder, version)
        self._stamp = version + 1
        self._compacting = compacting
        self.touched: dict[Table, DataFrame] = {}
        self.replaced: set[Table] = set()
        self.changed: dict[str, list[Segment]] = {}
        self.written: list[str] = []

    def outcome(self) -> Snapshot:
        """Return a snapshot that includes this transaction's uncommitted writes."""
        snapshot = copy(self)
        snapshot.segments = self.segments | self.changed
        return snapshot

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``."""
        self.replaced.add(table)
        return self._add(table, rows.withColumn("deleted", F.lit(False)), [])

    def rewrite(
        self,
        table: Table,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the buckets that the keys in ``keys_df`` map to by applying ``transform`` to their rows.

        The whole table is rewritten if it has a single bucket or uncompacted micro-batch writes.
        """
        segments = self.segments.get(table.name, [])
        num_buckets = (
            segments[0].buckets if segments and _have_disjoint_buckets(segments) else 1
        )
        affected_buckets = (
            Keys(keys_df).buckets(num_buckets) if num_buckets > 1 else {0}
        )
        if len(affected_buckets) == num_buckets:
            self.replace(table, transform(self.read(table)))
        elif affected_buckets:
            df = transform(
                _select_live_rows(
                    table,
                    self._scan(table, _restrict_to_buckets(segments, affected_buckets)),
                )
            )
            new_segment = self._write(
                table, df.withColumn("deleted", F.lit(False)), num_buckets
            )._replace(held=sorted(affected_buckets))
            self.changed[table.name] = [
                *_restrict_to_buckets(
                    segments, set(range(num_buckets)) - affected_buckets
                ),
                new_segment,
            ]

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to a table without a primary key."""
        if table.key:
            raise ValueError(f"{table.name} has a key; upsert into it")
        return self._add(table, rows, self.segments.get(table.name, []))

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Insert or update rows by primary key. ``rows`` must have at most one row per key."""
        return self.merge(table, rows.withColumn("deleted", F.lit(False)))

    def delete(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Delete the rows with the given keys by writing tombstones."""
        null_cols = {name: F.lit(None) for name in table.types if name not in table.key}
        return self.merge(
            table,
            keys_df.select(*table.key)
            .distinct()
            .withColumns({**null_cols, "deleted": F.lit(True)}),
        )

    def merge(self, table: Table, changes: DataFrame) -> DataFrame:
        """Apply upserts and deletes together. ``changes`` must have one row per key and a boolean ``deleted`` column."""
        if not table.key:
            raise ValueError(f"{table.name} has no key; append to it")
        return self._add(table, changes, self.segments.get(table.name, []))

    def _add(
        self, table: Table, rows: DataFrame, existing_segments: list[Segment]
    ) -> DataFrame:
        if table.name in self.changed:
            raise ValueError(f"{table.name} was already written in this transaction")
        new_segment = self._write(
            table,
            rows,
            (
                1
                if existing_segments
                else table.buckets_for(_size(self.segments.get(table.name, [])))
            ),
        )
        segments = [*existing_segments, new_segment]
        to_compact = _select_segments_to_compact(
            [segment for segment in segments if segment not in self._compacting]
        )
        if len(to_compact) >= SEGMENTS_PER_MERGE:
            merged_df = self._latest(table, to_compact)
            if table.key and to_compact == segments:
                merged_df = merged_df.filter("NOT deleted")
            segments[-len(to_compact) :] = [
                self._write(table, merged_df, table.buckets_for(_size(to_compact)))
            ]
        self.changed[table.name] = segments
        written_df = self._scan(table, [new_segment])
        self.touched[table] = written_df.select(*table.types)
        return _select_live_rows(table, written_df)

    def merged(self, table: Table) -> Segment:
        """Compact a table into one segment at the snapshot's version, so rows from later commits take precedence."""
        self._stamp = self.version
        self.replace(table, self.read(table))
        return self.changed[table.name][0]

    def _write(self, table: Table, rows: DataFrame, num_buckets: int) -> Segment:
        """Write a segment. An unbucketed segment that turns out too large is rewritten with buckets."""
        name = self._folder.new_name(f"{table.name}/segment={self._stamp:012d}-")
        cast_exprs = [
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in table.types.items()
        ]
        typed_df = rows.selectExpr(*cast_exprs, *(["deleted"] if table.key else []))
        writer = typed_df.write
        if num_buckets > 1:
            bucketed_df = typed_df.withColumn(
                "bucket", F.expr(f"pmod(xxhash64({table.found_by}), {num_buckets})")
            )
            writer = bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket")
        writer.save(
            self._folder / name,
            "parquet",
            **NO_SUCCESS_FILE_OPTIONS,
            **(LOG_PARQUET_OPTIONS if table.of_log_lines else {}),
        )
        segment = Segment(name, self._folder.size(name), num_buckets)
        if num_buckets == 1 and table.buckets_for(segment.size) > 2:
            segment = self._write(
                table, self._scan(table, [segment]), table.buckets_for(segment.size)
            )
            self._folder.discard(name)
        else:
            self.written.append(name)
        return segment


class Store:
    """A directory of tables and progress markers. Writes from threads that share a ``Store`` are serialized."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        retention_seconds: float = RETENTION_SECONDS,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._retention_seconds = retention_seconds
        self._next_in_line = threading.Lock()
        self._writing = threading.Lock()
        self._compacting: list[Segment] = []
        self._own_folders: set[str] = set()
        self._superseded: deque[tuple[float, str]] = deque()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit, for consistent reads across tables."""
        return Snapshot(self.spark, self.folder, self._version())

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self, spark: SparkSession | None = None) -> Iterator[Transaction]:
        """Open a transaction that atomically commits its writes and progress markers on exit, unless the block raises.

        ``spark`` overrides the session used for reads, for example with a streaming query's session.
        """
        with self._turn(), scratch_scope():
            txn = Transaction(
                spark or self.spark, self.folder, self._version(), self._compacting
            )
            marks_before = dict(txn.marks)
            yield txn
            if txn.changed or txn.marks != marks_before:
                self._commit(txn)

    @contextmanager
    def _turn(self) -> Iterator[None]:
        """Hold the write lock. The next waiting thread acquires it before the previous holder can reacquire it."""
        with self._next_in_line:
            self._writing.acquire()
        try:
            yield
        finally:
            self._writing.release()

    def compact(self, tables: Sequence[Table]) -> None:
        """Compact each multi-segment table into a single segment, allowing concurrent writes."""
        for table in tables:
            with self._turn():
                txn = Transaction(self.spark, self.folder, self._version())
                self._compacting = old_segments = txn.segments.get(table.name, [])
            try:
                if len(old_segments) > 1:
                    self._swap(table, old_segments, txn.merged(table))
            finally:
                self._compacting = []

    def _swap(
        self, table: Table, old_segments: list[Segment], compacted_segment: Segment
    ) -> None:
        with self.transaction() as txn:
            if (segments := txn.segments[table.name])[
                : len(old_segments)
            ] == old_segments:
                txn.changed[table.name] = [
                    compacted_segment,
                    *segments[len(old_segments) :],
                ]
                txn.written.append(compacted_segment.folder)
            else:
                self.folder.discard(compacted_segment.folder)

    def unused_folders(self) -> list[str]:
        """List the segment and commit directories that the latest commit no longer references.

        A running writer cleans up its own directories. Those from earlier runs are left for the store's owner, who can
        delete them once no reader is using an older commit.
        """
        snapshot = self.snapshot()
        referenced_dirs = tuple(
            segment.folder
            for segments in snapshot.segments.values()
            for segment in segments
        )
        upper_bounds = {
            "*/segment=*": f"segment={snapshot.version + 1:012d}",
            f"{COMMITS_DIR}/[0-9]*": f"{snapshot.version:012d}",
        }
        return [
            path
            for pattern, upper_bound in upper_bounds.items()
            for path in self.folder.matching(pattern)
            if not path.endswith(referenced_dirs)
            and path.rpartition("/")[2] < upper_bound
        ]

    def _commit(self, txn: Transaction) -> None:
        tables = txn.outcome().segments
        commit_dir = _commit_path(txn.version + 1)
        staging_dir = self.folder.new_name(f"{COMMITS_DIR}/_draft-")
        self.folder.write_text(
            f"{staging_dir}/commit.json",
            json.dumps({"tables": tables, "marks": txn.marks}),
        )
        if self._version() != txn.version or not self.folder.publish(
            staging_dir, commit_dir
        ):
            raise ConcurrentCommitError(
                f"{self.folder.path} changed after version {txn.version} was read"
            )
        self._own_folders.update([commit_dir, *txn.written])
        self._retire(
            self._own_folders
            - {
                commit_dir,
                *(
                    segment.folder
                    for segments in tables.values()
                    for segment in segments
                ),
            }
        )

    def _retire(self, superseded_dirs: set[str]) -> None:
        """Queue this writer's superseded directories for deletion and delete those past the retention period.

        This keeps a long-running writer from filling the disk while giving readers time to finish.
        """
        now = time.monotonic()
        self._own_folders -= superseded_dirs
        self._superseded.extend(
            (now + self._retention_seconds, name) for name in superseded_dirs
        )
        while self._superseded and self._superseded[0][0] < now:
            self.folder.discard(self._superseded.popleft()[1])

    def _version(self) -> int:
        return int(self.folder.last_matching(f"{COMMITS_DIR}/[0-9]*") or 0)


def _select_live_rows(table: Table, rows: DataFrame) -> DataFrame:
    return (rows.filter("NOT deleted") if table.key else rows).selectExpr(*table.types)


def _newest(table: Table, versions_df: DataFrame) -> DataFrame:
    value_cols = [name for name in (*table.types, "deleted") if name not in table.key]
    return versions_df.groupBy(*table.key).agg(
        *(F.expr(f"max_by({name}, _version) AS {name}") for name in value_cols)
    )


def _size(segments: Sequence[Segment]) -> int:
    return sum(segment.size for segment in segments)


def _have_disjoint_buckets(segments: Sequence[Segment]) -> bool:
    """Return whether each bucket is current in at most one segment, so that reads need no deduplication."""
    return len(segments) < 2 or all(segment.held for segment in segments)


def _restrict_to_buckets(
    segments: Sequence[Segment], buckets: set[int]
) -> list[Segment]:
    overlaps = ((segment, sorted(segment.current & buckets)) for segment in segments)
    return [
        seg._replace(held=ids, size=ceil(seg.size * len(ids) / len(seg.current)))
        for seg, ids in overlaps
        if ids
    ]


def _commit_path(version: int) -> str:
    return f"{COMMITS_DIR}/{version:012d}"


def _select_segments_to_compact(segments: list[Segment]) -> list[Segment]:
    """Select the newest segments for size-tiered compaction, so that large segments are rarely rewritten.

    Stop at the first segment that is over twice their combined size or would take the total past ``MAX_MERGE_BYTES``.
    """
    start = len(segments) - 1
    total_bytes = segments[-1].size
    while start and segments[start - 1].size <= min(
        2 * total_bytes, MAX_MERGE_BYTES - total_bytes
    ):
        start -= 1
        total_bytes += segments[start].size
    return segments[start:]
