"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from porchlight.jobs import cells as cell_jobs
from porchlight.jobs.layout import CELLS, GATES, RAW_LOG, RELAYED_LOG, SCORES
from porchlight.jobs.profiles import ALL_PARTS, export_cells
from porchlight.operators import messages
from porchlight.plans import streams
from porchlight.plans.defaults import SAMPLE_CIPHER
from porchlight.plans.profiles import create_store_from_cells
from porchlight.sources.store import Store
from porchlight.streaming import logs, profiles, sources
from porchlight.streaming.batches import AVAILABLE_NOW, commit_each_batch, planned_for
from porchlight.streaming.cooccurrence import read_matrices, start_cooccurrence
from porchlight.streaming.service import ProfileService
from porchlight.streaming.topics import EARLIEST, LATEST, FolderTopic, Subscription
from tests.helpers import assert_rows_equal, make_df
from tests.inbox import StreamInputDir


def run_stream_with_restart(
    input_dir: StreamInputDir, table: str, rows: list, start_query
) -> None:
    """Run the stream on the first half of the rows, then restart it to replay that batch and process the rest."""
    input_dir.rows(table, rows[: len(rows) // 2])
    start_query(
        checkpoint=input_dir.checkpoint, interval=AVAILABLE_NOW
    ).awaitTermination()
    input_dir.forget_last_batch()
    input_dir.rows(table, rows[len(rows) // 2 :])
    start_query(
        checkpoint=input_dir.checkpoint, interval=AVAILABLE_NOW
    ).awaitTermination()


def assert_packed_in_runs(published_rows, log_rows, max_lines_per_message: int) -> None:
    assert_rows_equal([row[:3] for row in published_rows], log_rows)
    line_positions = {
        line_id: n
        for n, (_, line_id) in enumerate(
            sorted((day, line_id) for line_id, day, _ in log_rows)
        )
    }
    rows_by_message = defaultdict(list)
    for row in sorted(published_rows):
        rows_by_message[row.message_id].append(row)
    for message_rows in rows_by_message.values():
        assert [row.place for row in message_rows] == list(
            range(1, len(message_rows) + 1)
        )[:max_lines_per_message]
        assert (
            len(
                {
                    (row.log_day, line_positions[row.line_id] - row.place)
                    for row in message_rows
                }
            )
            == 1
        )


def test_published_messages_contain_consecutive_log_lines(spark, data):
    log_rows = data.database.sql("FROM access_log").fetchall()
    assert_packed_in_runs(
        streams.publish_and_read_lines(spark, data.folder).collect(),
        log_rows,
        messages.MAX_LINES_PER_MESSAGE,
    )


def test_shipper_and_splitter_resume_from_checkpoints(spark, inbox, log, tmp_path):
    topic = FolderTopic(tmp_path / "topic")
    source = sources.log_source_from_table(spark, inbox.path)
    assert topic.read(spark).isEmpty()
    renumbered_rows = [(n, *row[1:]) for n, row in enumerate(log)]

    def publish_and_split(**kwargs):
        logs.start_shipper(source, topic, run_length=7, **kwargs).awaitTermination()
        stream_df = topic.stream(spark, Subscription(tmp_path / "offsets", EARLIEST))
        return logs.start_line_splitter(
            stream_df, tmp_path / "lines", tmp_path / "offsets", AVAILABLE_NOW
        )

    run_stream_with_restart(inbox, "access_log", renumbered_rows, publish_and_split)
    assert_packed_in_runs(
        messages.unpack(topic.read(spark)).collect(), renumbered_rows, 7
    )
    expected = [
        (day, line, line.rstrip("\t").count("\t") >= 15) for _, day, line in log if line
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "lines")), expected)


def test_ingest_resumes_line_numbering_within_file(spark, odd, inbox, log, store):
    logs.save_position(store, logs.LogPosition(date(2024, 2, 27), 21))
    run_stream_with_restart(
        inbox,
        "access_log",
        log,
        lambda **kwargs: logs.start_ingest(
            sources.log_source_from_table(spark, inbox.path), store, **kwargs
        ),
    )
    assert_rows_equal(store.read(RAW_LOG), odd.rows("ingested_lines"))


def test_ingest_preserves_line_order_across_file_splits(spark, inbox, store):
    lines_by_day = {
        date(2024, 3, 1): [str(n) * (n % 3) for n in range(400)],
        date(2024, 3, 3): ["", "last"],
    }
    for day, lines in lines_by_day.items():
        inbox.text(f"access.{day:%Y%m%d}.log", lines)
    inbox.text("notes.txt", ["not a log"])
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    logs.start_ingest(
        sources.log_files(small_split_session, inbox.path),
        store,
        inbox.checkpoint,
        AVAILABLE_NOW,
    ).awaitTermination()
    actual = [row[1:] for row in store.read(RAW_LOG).orderBy("line_id").collect()]
    assert actual == [
        (day, n, line)
        for day, lines in lines_by_day.items()
        for n, line in enumerate(lines, 1)
    ]


def test_rotated_logs_reach_each_consumer_once_and_invalid_filenames_are_reported(
    spark, inbox, tmp_path
):
    topic = FolderTopic(tmp_path / "topic")
    reported_files = {}
    day = date(2024, 3, 1)
    source = sources.log_files(
        spark,
        inbox.path,
        None,
        r"api\.([0-9-]+)\.([0-9]+)\.log",
        reported_files.__setitem__,
    )
    stores = {
        start_offset: Store(spark, tmp_path / start_offset)
        for start_offset in (EARLIEST, LATEST)
    }

    def publish_and_relay(offset_override: str | None = None):
        logs.start_shipper(
            source, topic, inbox.checkpoint, 2, AVAILABLE_NOW
        ).awaitTermination()
        for start_offset, store in stores.items():
            subscription = Subscription(
                tmp_path / f"{start_offset}-offsets",
                offset_override or start_offset,
                batch_size=1,
            )
            logs.start_relay(
                topic, store, subscription, AVAILABLE_NOW
            ).awaitTermination()

    misnamed_files = {
        "api.log": 3,
        "api.2024-02-30.1.log": 3,
        "api.2024-03-01.x.log": 3,
    }
    for name in ("api.2024-03-01.01.log", "api.2024-03-01.00.log", *misnamed_files):
        inbox.text(name, ["a", "", "a"])
    publish_and_relay()
    inbox.text("api.2024-03-01.02.log", ["a", "", "a"])
    logs.start_shipper(
        source, topic, inbox.checkpoint, 2, AVAILABLE_NOW
    ).awaitTermination()
    published_df = topic.read(spark)
    assert published_df.select("key").distinct().count() == 6
    topic.publish(published_df.filter("shipment LIKE '000000000001%'"), "again")
    publish_and_relay(offset_override=EARLIEST)

    expected = [
        (day, file_index, line_number, line)
        for file_index in range(3)
        for line_number, line in enumerate(["a", "", "a"], 1)
    ]
    assert_rows_equal(stores[EARLIEST].read(RELAYED_LOG).drop("line_id"), expected)
    assert_rows_equal(stores[LATEST].read(RELAYED_LOG).drop("line_id"), expected[6:])
    assert reported_files == misnamed_files


def test_aqe_is_disabled_only_for_small_batches(spark, inbox, log, store, monkeypatch):
    monkeypatch.setattr("porchlight.streaming.batches.SMALL_BATCH_ROWS", 2)
    aqe_settings = []

    def record_aqe_settings(batch_df, txn):
        with planned_for(batch_df):
            aqe_settings.append(
                [
                    session.conf.get("spark.sql.adaptive.enabled")
                    for session in (txn.spark, spark)
                ]
            )

    for rows in (log[:2], log[2:5]):
        inbox.rows("access_log", rows)
    stream_df = sources.log_source_from_table(
        spark, inbox.path, files_per_batch=1
    ).stream
    commit_each_batch(
        stream_df, store, record_aqe_settings, inbox.checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    assert aqe_settings == [["false", "true"], ["true", "true"]]


def test_profile_stream_recovers_from_failures_before_and_after_commit(
    spark, odd, inbox, log, monkeypatch
):
    store = create_store_from_cells(spark, odd.folder, *ALL_PARTS)
    source = sources.log_source_from_table(spark, inbox.path, files_per_batch=1)

    def run_stream():
        profiles.start_profile_stream(
            source,
            odd.tables,
            SAMPLE_CIPHER,
            store,
            inbox.checkpoint,
            AVAILABLE_NOW,
            report_changes=True,
        ).awaitTermination()

    inbox.rows("access_log", log[:25])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "_commit", lambda *_: 1 / 0)
        run_stream()
    run_stream()
    inbox.forget_last_batch()
    for rows in ([], log[25:]):
        inbox.rows("access_log", rows)
    run_stream()
    expected = odd.world.stored().serve(odd.world, odd.world.requests)
    assert_rows_equal(store.read(SCORES), expected.rows())
    assert_rows_equal(profiles.read_profile_changes(store), expected.changed_users())
    assert profiles.read_profile_changes(store, store.snapshot().version).isEmpty()


@pytest.mark.usefixtures("all_tables_large")
def test_gate_stream_writes_no_duplicates_after_restart(spark, odd, inbox, log):
    store = create_store_from_cells(spark, odd.folder, GATES)
    source = sources.log_source_from_table(spark, inbox.path)
    run_stream_with_restart(
        inbox,
        "access_log",
        log,
        lambda **kwargs: profiles.start_gate_stream(
            source, SAMPLE_CIPHER, store, **kwargs
        ),
    )
    expected = odd.world.stored().serve(odd.world, odd.world.requests).opened_gates()
    assert_rows_equal(store.read(GATES).filter("line_id IS NOT NULL"), expected)


@pytest.mark.usefixtures("all_tables_large")
def test_cooccurrence_pairs_span_batches(spark, odd, inbox, store):
    feeds = ("listing", "community")
    lines = odd.database.sql("FROM history_lines").fetchall()
    for batch_lines in (lines[:150], lines[100:]):
        for feed in feeds:
            inbox.text(
                f"{feed}/{{}}.txt", [line for name, line in batch_lines if name == feed]
            )
        start_cooccurrence(
            sources.read_history_stream(spark, inbox.path),
            store,
            inbox.checkpoint,
            AVAILABLE_NOW,
        ).awaitTermination()
        inbox.forget_last_batch()
    assert_rows_equal(
        read_matrices(store), [row for row in odd.rows("feed_pairs") if row[0] in feeds]
    )


def test_service_handles_new_files_nightly_decay_and_updated_likes(
    spark, odd, inbox, log, tmp_path, monkeypatch
):
    first_day = date(2024, 3, 7)
    second_day = date(2024, 3, 8)
    store = create_store_from_cells(spark, odd.folder, *ALL_PARTS)
    model = odd.world
    tables = {**odd.tables, "member_likes": make_df(spark, "member_likes")}
    service_args = (
        sources.log_files(spark, inbox.path),
        FolderTopic(tmp_path / "topic"),
        tables,
        SAMPLE_CIPHER,
        store,
    )

    with ProfileService(*service_args, inbox.checkpoint, interval=0.2) as service:
        for day in (first_day, second_day):
            inbox.text(
                f"access.{day:%Y%m%d}.log",
                [line for _, log_day, line in log if log_day == day],
            )
            service.catch_up()
            service.end_day(first_day)
            tables.update(odd.tables)
        service.serve(today=lambda: service.stop() or date(2024, 3, 9))

    with monkeypatch.context() as patch:
        patch.setattr(model, "likes", defaultdict(set))
        expected = (
            model.stored()
            .serve(model, (r for r in model.requests if r.log_day == first_day))
            .night()
        )
    expected.serve(
        model, (r for r in model.requests if r.log_day == second_day)
    ).night()
    assert_rows_equal(store.read(SCORES), expected.rows())

    export_store = Store(spark, tmp_path / "exported")
    export_cells(store, export_store)
    assert_rows_equal(
        store.read(CELLS).drop("written_at"),
        export_store.read(CELLS).drop("written_at"),
    )
    with pytest.raises(ValueError, match="undo"):
        cell_jobs.decay_profiles(store, date(2024, 3, 9))


def test_service_skips_decay_on_first_start(spark, odd, inbox, tmp_path):
    store = create_store_from_cells(spark, odd.folder, SCORES)
    service_args = (
        sources.log_files(spark, inbox.path),
        FolderTopic(tmp_path / "topic"),
        odd.tables,
        SAMPLE_CIPHER,
        store,
    )
    with ProfileService(
        *service_args, inbox.checkpoint, interval=0.2, publish_cells=False
    ) as service:
        service.serve(today=lambda: service.stop() or date(2024, 3, 9))
    assert_rows_equal(store.read(SCORES), odd.rows("stored_profile"))
    assert service.end_day(date(2024, 3, 10)) == 2
