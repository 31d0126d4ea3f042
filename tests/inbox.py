"""Helpers for feeding file-source streams one file at a time."""

import os
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import make_arrow_table


def forget_last_batch(checkpoint: Path) -> None:
    """Delete the last commit so Spark replays the batch, simulating a failure between the sink write and the commit."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint / "commits").glob("[0-9]*")
    )
    for path in (checkpoint / "commits").glob(f"*{last_batch_id}*"):
        path.unlink()


class StreamInputDir:
    """A stream's input directory and checkpoint location. Files are added atomically and in order."""

    def __init__(self, root: Path):
        self.path = root / "inbox"
        self.checkpoint = root / "checkpoint"
        self.path.mkdir()
        self._delivered = 0

    def _deliver(self, name_template: str, write_fn) -> None:
        self._delivered += 1
        staging_path = self.path.parent / "draft"
        target_path = self.path / name_template.format(self._delivered)
        write_fn(staging_path)
        os.utime(staging_path, (1_700_000_000 + self._delivered,) * 2)
        target_path.parent.mkdir(exist_ok=True)
        staging_path.rename(target_path)

    def rows(self, table: str, rows) -> None:
        self._deliver(
            "{}.parquet",
            lambda path: pq.write_table(make_arrow_table(table, rows), path),
        )

    def text(self, name_template: str, lines) -> None:
        self._deliver(
            name_template,
            lambda path: path.write_text(
                "".join(f"{line}\n" for line in lines), encoding="utf-8"
            ),
        )

    def forget_last_batch(self) -> None:
        forget_last_batch(self.checkpoint)
