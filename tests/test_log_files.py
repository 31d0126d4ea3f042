"""Tests that log ingestion never drops, alters or duplicates lines, regardless of file name, age or growth pattern."""

import gzip
import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from porchlight import cli
from porchlight.jobs.layout import LOG_FILES, RELAYED_LOG
from porchlight.operators import messages
from porchlight.sources.store import Store
from porchlight.streaming import logs, sources
from porchlight.streaming.batches import AVAILABLE_NOW
from porchlight.streaming.topics import EARLIEST, FolderTopic, Subscription
from tests.helpers import assert_rows_equal
from tests.inbox import forget_last_batch

FIRST, THIRD = date(2024, 3, 1), date(2024, 3, 3)


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(tmp_path / "topic")


def read_published_lines(spark, topic):
    return messages.unpack(topic.read(spark)).select("log_day", "line_no", "line")


def append(log_dir: Path, day: date, data: bytes) -> None:
    with open(log_dir / f"access.{day:%Y%m%d}.log", "ab") as file:
        file.write(data)


def test_files_with_old_mtimes_or_duplicate_or_large_numbers_are_shipped_once(
    spark, inbox, topic, store, tmp_path
):
    skipped_files = {}
    ledger = Store(spark, tmp_path / "ledger")
    source = sources.log_files(spark, inbox.path, report=skipped_files.__setitem__)

    def run_shipper(checkpoint):
        logs.start_shipper(
            source, topic, checkpoint, interval=AVAILABLE_NOW, ledger=ledger
        ).awaitTermination()

    files = {
        "07": ["a\rb", "c\r"],
        "7": ["twin"],
        "2100": ["", "high"],
        "20240301235959": ["x"],
        "007": ["old", ""],
    }
    for file_no, lines in files.items():
        if file_no == "007":
            run_shipper(inbox.checkpoint)
        inbox.text(f"access.20240301.{file_no}.log", lines)
    os.utime(inbox.path / "access.20240301.007.log", (1, 1))
    (inbox.path / "access.20240301.7.log.gz").write_bytes(gzip.compress(b"twin\n"))
    inbox.text("notes[1].txt", ["stray"])
    run_shipper(inbox.checkpoint)
    assert skipped_files == {"access.20240301.7.log.gz": 1, "notes[1].txt": 1}

    run_shipper(tmp_path / "new-checkpoint")
    logs.start_relay(
        topic, store, Subscription(tmp_path / "offsets", EARLIEST), AVAILABLE_NOW
    ).awaitTermination()
    expected = [
        (FIRST, int(file_no), *line)
        for file_no, lines in files.items()
        for line in enumerate(lines, 1)
    ]
    relayed = store.read(RELAYED_LOG).orderBy("line_id").collect()
    assert [row[:4] for row in relayed] == expected
    assert (
        relayed[-1].line_id - relayed[0].line_id + 1
        == len(expected)
        == read_published_lines(spark, topic).count()
    )
    assert ledger.read(LOG_FILES).count() == len(files)


def test_line_ids_are_stable_after_failure_between_publish_and_ledger_commit(
    spark, inbox, topic, monkeypatch
):
    def run_shipper():
        source = sources.log_files(spark, inbox.path)
        logs.start_shipper(
            source, topic, inbox.checkpoint, interval=AVAILABLE_NOW
        ).awaitTermination()

    inbox.text("access.20240301.5.log", ["a", "b"])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "_commit", lambda *_: 1 / 0)
        run_shipper()
    inbox.text("access.20240301.4.log", ["c"])
    run_shipper()
    lines = sorted(messages.unpack(topic.read(spark)).collect())
    assert [(row.line_id - lines[0].line_id, row.line) for row in lines] == list(
        enumerate("abc")
    )


def test_modified_files_emit_only_new_or_changed_lines(spark, inbox, topic):
    skipped_files = {}
    log_dir = inbox.path / "api [eu] 100%"
    source = sources.log_files(
        spark, f"{inbox.path}/*", report=skipped_files.__setitem__
    )
    # File number -> (initial content, final content, lines the change should emit).
    changes = {
        1: ("grown\n\n", "grown\n\n\nmore\n", [(3, ""), (4, "more")]),
        2: (
            "cut\nin the mi",
            "cut\nin the middle\nend\n",
            [(2, "in the middle"), (3, "end")],
        ),
        3: ("same\nsize\n", "size\nsame\n", [(1, "size"), (2, "same")]),
        4: ("long\ner\nfile\n", "short\n", [(1, "short")]),
        5: ("", "was empty\n", [(1, "was empty")]),
        6: ("only touched\n", "only touched\n", []),
        7: ("no line feed", "no line feed\nyet\n", [(2, "yet")]),
    }
    log_dir.mkdir()
    for run_no in range(3):
        for file_no, contents in changes.items():
            path = log_dir / f"access.20240301.{file_no}.log"
            path.write_text(contents[min(run_no, 1)])
            os.utime(path, (1000 + run_no,) * 2)
        (log_dir / f"access.20240303.{run_no}.log").write_text("next\n")
        logs.start_shipper(
            source, topic, inbox.checkpoint, interval=AVAILABLE_NOW
        ).awaitTermination()

    initial_lines = [
        (file_no, *line)
        for file_no, contents in changes.items()
        for line in enumerate(contents[0].splitlines(), 1)
    ]
    new_lines = [
        (file_no, *line) for file_no, (*_, added) in changes.items() for line in added
    ]
    lines = (
        messages.unpack(topic.read(spark))
        .filter(f"log_day = DATE '{FIRST}'")
        .orderBy("line_id")
        .collect()
    )
    assert [
        (row.file_no, row.line_no, row.line) for row in lines
    ] == initial_lines + new_lines
    assert len({row.line_id for row in lines}) == len(lines)
    assert not skipped_files


def test_retried_batch_excludes_later_file_changes(spark, inbox, topic, monkeypatch):
    def run_shipper():
        source = sources.log_files(spark, inbox.path)
        logs.start_shipper(
            source, topic, inbox.checkpoint, interval=AVAILABLE_NOW
        ).awaitTermination()

    append(inbox.path, FIRST, b"a\n")
    run_shipper()
    append(inbox.path, FIRST, b"b\n")
    inbox.text("access.20240303.1.log", ["x"])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="division by zero"
    ):
        patch.setattr(Store, "_commit", lambda *_: 1 / 0)
        run_shipper()
    append(inbox.path, FIRST, b"c\n")
    inbox.text("access.20240303.2.log", [])
    run_shipper()
    assert_rows_equal(
        read_published_lines(spark, topic),
        [(FIRST, 1, "a"), (FIRST, 2, "b"), (FIRST, 3, "c"), (THIRD, 1, "x")],
    )


def test_partial_line_is_deferred_across_restarts_and_daily_rotation(
    spark, inbox, topic, store, tmp_path
):
    source = sources.log_source_from_tail(
        spark,
        f"{inbox.path}/access.%Y%m%d.log",
        sources.LogPosition(FIRST, 2),
        block_bytes=7,
    )

    def run_shipper(checkpoint=inbox.checkpoint):
        logs.start_shipper(
            source, topic, checkpoint, 2, AVAILABLE_NOW, store
        ).awaitTermination()

    append(inbox.path, date(2024, 2, 29), b"before the start\n")
    append(inbox.path, FIRST, "skipped\n\n\nover\rseveral blocks\n漢".encode()[:-1])
    run_shipper()
    expected = [(FIRST, 2, ""), (FIRST, 3, ""), (FIRST, 4, "over\rseveral blocks")]
    assert_rows_equal(read_published_lines(spark, topic), expected)

    forget_last_batch(inbox.checkpoint)
    append(inbox.path, THIRD, b"new day\n")
    append(inbox.path, FIRST, "漢字\n".encode()[2:])
    run_shipper()
    expected += [(FIRST, 5, "漢字"), (THIRD, 1, "new day")]
    assert_rows_equal(read_published_lines(spark, topic), expected)

    append(inbox.path, THIRD, b"new day\nunfinished")
    run_shipper(tmp_path / "new-checkpoint")
    assert_rows_equal(
        read_published_lines(spark, topic), [*expected, (THIRD, 2, "new day")]
    )


def test_running_follower_reads_appended_lines_and_fails_on_truncation(
    spark, inbox, topic, store
):
    query = logs.start_follower(
        f"file://{inbox.path}/access.%Y%m%d.log", topic, store, pause=0.1
    )
    try:
        for data in (b"one\n" + b"x" * 200_000, b"\n"):
            append(inbox.path, FIRST, data)
            query.processAllAvailable()
        assert_rows_equal(
            read_published_lines(spark, topic),
            [(FIRST, 1, "one"), (FIRST, 2, "x" * 200_000)],
        )
        os.truncate(inbox.path / "access.20240301.log", 0)
        with pytest.raises(StreamingQueryException, match="has shrunk"):
            query.awaitTermination(60)
    finally:
        query.stop()


def test_tail_log_command_starts_from_given_line(spark, inbox, topic, store):
    append(inbox.path, FIRST, b"a\nb\n")
    common_args = [
        f"--topic={topic.path}",
        f"--store={store.folder.path}",
        "--from-day=2024-03-01",
        "--from-line=2",
    ]
    cli.main(
        ["tail-log", f"--files={inbox.path}/access.%Y%m%d.log", *common_args, "--once"]
    )
    assert_rows_equal(read_published_lines(spark, topic), [(FIRST, 2, "b")])
    with pytest.raises(ValueError, match="spell out a day"):
        cli.main(
            ["tail-log", f"--files={inbox.path}/access.log", *common_args, "--once"]
        )
