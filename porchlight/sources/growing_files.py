"""A streaming source that tails daily files while they are being written.

Spark's file source reads each file only once. This source's offset instead maps each day to the byte position just
after the last line feed in its file. A micro-batch is the byte range between two offsets, so partial lines are
deferred, a replayed batch reads the same lines, and lines appended to yesterday's file after midnight are still
ingested. The driver reads only file sizes and trailing bytes; executors read the lines in blocks.

Files are opened with PyArrow, so their path or URI must be accessible from every node.
"""

import sys
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, datetime
from os.path import abspath
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

BLOCK_BYTES = 32 << 20
_PEEK_BYTES = 1 << 16
_LINE_FEED = b"\n"

# Pickle the reader by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_tail_stream(
    spark: SparkSession,
    pattern: str,
    first_day: date = date.min,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """A stream of the completed lines of the files that fit a pattern such as ``/logs/access.%Y%m%d.log``.

    Each row has the file's ``log_day``, the ``line`` as bytes, the ``end_byte`` after its line feed, and its
    ``block_start`` and ``reading_order`` within that block. A file that shrinks stops the stream with an error.
    """
    folder, _, name_pattern = (
        str(pattern) if urlsplit(str(pattern)).scheme else abspath(pattern)
    ).rpartition("/")
    if _parse_file_date(date(2001, 2, 3).strftime(name_pattern), name_pattern) != date(
        2001, 2, 3
    ):
        raise ValueError(
            f"the file name in {pattern} must spell out a day, as with %Y%m%d"
        )
    # Without this, an availableNow run would only replay an interrupted batch and then stop.
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    spark.dataSource.register(FileTailDataSource)
    options = {
        "folder": folder,
        "name": name_pattern,
        "first_day": first_day.isoformat(),
        "block_bytes": block_bytes,
    }
    return spark.readStream.format(FileTailDataSource.name()).options(**options).load()


def _parse_file_date(file_name: str, pattern: str) -> date | None:
    with suppress(ValueError):
        day = datetime.strptime(file_name, pattern).date()
        return day if day.strftime(pattern) == file_name else None


@dataclass
class _BlockPartition(InputPartition):
    """An input partition covering the lines of a daily file that begin in the byte range ``[start, stop)``."""

    day: date
    start: int
    stop: int


class FileTailDataSource(DataSource):
    """The Python data source used by :func:`read_tail_stream`."""

    def schema(self) -> str:
        return "log_day date, block_start bigint, reading_order bigint, end_byte bigint, line binary"

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _FileTailStreamReader(self.options)


class _FileTailStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self._files, self._folder = fs.FileSystem.from_uri(options["folder"])
        self._name = options["name"]
        self._block_bytes = int(options["block_bytes"])
        self._first_day = date.fromisoformat(options["first_day"])
        self._measured: dict[date, tuple[int, int]] = {}

    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        file_infos = self._files.get_file_info(
            fs.FileSelector(self._folder, allow_not_found=True)
        )
        file_dates = (
            _parse_file_date(file.base_name, self._name)
            for file in file_infos
            if file.is_file
        )
        # Check the newest file first, so a day's last lines never arrive after the next day's first lines.
        days = sorted(
            (day for day in file_dates if day and day >= self._first_day), reverse=True
        )
        return {
            day.isoformat(): end_offset
            for day in days
            if (end_offset := self._completed_bytes(day))
        }

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[_BlockPartition]:
        blocks = []
        for iso_date, end_byte in sorted(end.items()):
            day, start_byte = date.fromisoformat(iso_date), start.get(iso_date, 0)
            if end_byte < start_byte:
                raise OSError(
                    f"{self._path(day)} has shrunk below the {start_byte} bytes that were read"
                )
            offsets = range(start_byte, end_byte, self._block_bytes)
            blocks += [
                _BlockPartition(day, offset, min(offset + self._block_bytes, end_byte))
                for offset in offsets
            ]
        return blocks or [_BlockPartition(date.min, 0, 0)]

    def read(self, block: _BlockPartition) -> Iterator[pa.RecordBatch]:
        if block.start == block.stop:
            return
        data = self._with_whole_last_line(block)
        offsets = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(_LINE_FEED)) + 1
        if (count := len(offsets) - 1) > 0:
            lines = pa.Array.from_buffers(
                pa.large_binary(),
                count,
                [None, pa.py_buffer(offsets), pa.py_buffer(data)],
            )
            yield pa.record_batch(
                {
                    "log_day": pa.repeat(block.day, count),
                    "block_start": pa.repeat(block.start, count),
                    "reading_order": np.arange(count),
                    "end_byte": offsets[1:] + (block.start - 1),
                    "line": pc.binary_slice(lines, 0, -1).cast(pa.binary()),
                }
            )

    def _path(self, day: date) -> str:
        return f"{self._folder}/{day.strftime(self._name)}"

    def _completed_bytes(self, day: date) -> int:
        """Return the offset after the file's last line feed, scanning only bytes appended since the previous call."""
        size, (prev_size, end_offset) = self._files.get_file_info(
            self._path(day)
        ).size, self._measured.get(day, (0, 0))
        if size is None or size == prev_size:
            return end_offset
        if size < prev_size:
            raise OSError(
                f"{self._path(day)} has shrunk from {prev_size} to {size} bytes"
            )
        with self._files.open_input_file(self._path(day)) as file:
            for chunk_start in reversed(range(prev_size, size, _PEEK_BYTES)):
                if (
                    index := file.read_at(
                        min(_PEEK_BYTES, size - chunk_start), chunk_start
                    ).rfind(_LINE_FEED)
                ) >= 0:
                    end_offset = chunk_start + index + 1
                    break
        self._measured[day] = size, end_offset
        return end_offset

    def _with_whole_last_line(self, block: _BlockPartition) -> bytes:
        """Read a block through the end of its last line.

        The preceding byte is included to indicate whether the block starts on a line boundary.
        """
        with self._files.open_input_file(self._path(block.day)) as file:
            file.seek(max(block.start - 1, 0))
            chunks = [
                file.read(1) if block.start else _LINE_FEED,
                file.read(block.stop - block.start),
            ]
            while file.tell() < block.stop or not chunks[-1].endswith(_LINE_FEED):
                if not (chunk := file.read(_PEEK_BYTES)):
                    raise OSError(
                        f"{self._path(block.day)} has shrunk while it was read"
                    )
                chunks.append(b"".join(chunk.partition(_LINE_FEED)[:2]))
        return b"".join(chunks)
