"""Tests that batch, streaming and decay jobs sharing a store score each line exactly once and keep cells in sync."""

import threading
from datetime import date

import pytest

from porchlight.jobs import nights, profiles
from porchlight.jobs.layout import CELLS, SCORES
from porchlight.jobs.publishing import CELL_MAPPINGS
from porchlight.operators.frames import union_all
from porchlight.plans.defaults import SAMPLE_CIPHER, TODAY
from porchlight.plans.profiles import create_store_from_cells
from porchlight.sources.keys import Keys
from porchlight.sources.store import Store, Transaction
from porchlight.streaming import sources
from porchlight.streaming.batches import AVAILABLE_NOW
from porchlight.streaming.profiles import start_profile_stream
from tests.helpers import assert_rows_equal, make_df, to_row_multiset, traffic

NIGHT = date(2024, 3, 7)


@pytest.fixture
def live(spark, odd):
    store = create_store_from_cells(spark, odd.folder, *profiles.ALL_PARTS)
    profiles.enable_publishing(store)
    return store


@pytest.fixture
def stream(spark, odd, inbox):
    def run_stream(store: Store, rows: list) -> None:
        inbox.rows("access_log", rows)
        stream_args = (
            sources.log_source_from_table(spark, inbox.path),
            odd.tables,
            SAMPLE_CIPHER,
            store,
            inbox.checkpoint,
        )
        start_profile_stream(*stream_args, AVAILABLE_NOW).awaitTermination()

    return run_stream


def assert_cells_match_export(store: Store) -> None:
    exported_df = union_all(
        *(mapping.write(store.read(table)) for table, mapping in CELL_MAPPINGS.items())
    )
    assert_rows_equal(store.read(CELLS).drop("written_at"), exported_df)


def populate_scores(store: Store, num_users: int) -> None:
    with store.transaction() as txn:
        scores_df = store.spark.range(num_users).selectExpr(
            "id", "'need'", *["''"] * 6, "100"
        )
        txn.replace(SCORES, scores_df.toDF(*SCORES.types))


def test_stream_processes_only_lines_missing_from_partial_backfill(
    spark, odd, log, live, stream
):
    reference_model = odd.world
    archived_ids = {row[0] for i, row in enumerate(log[: 2 * len(log) // 3]) if i % 5}
    archive_df = make_df(
        spark, "access_log", [row for row in log if row[0] in archived_ids]
    )
    profiles.backfill({**odd.tables, "access_log": archive_df}, SAMPLE_CIPHER, live)
    assert_cells_match_export(live)
    for _ in range(2):
        stream(live, log)

    expected = reference_model.stored().rebuild(
        reference_model,
        (
            request
            for request in reference_model.requests
            if request.line_id in archived_ids
        ),
    )
    expected.serve(
        reference_model,
        (
            request
            for request in reference_model.requests
            if request.line_id not in archived_ids
        ),
    )
    assert_rows_equal(live.read(SCORES), expected.rows())
    assert_cells_match_export(live)


def test_batch_jobs_stream_and_replay_score_each_line_once(
    spark, odd, log, inbox, store
):
    tables = {
        **odd.tables,
        **{
            name: make_df(spark, name)
            for name in ("member_likes", "member_demand", "user_daily")
        },
    }
    profiles.score_searches(
        tables | {"access_log": make_df(spark, "access_log", log[::2])},
        SAMPLE_CIPHER,
        store,
    )
    inbox.rows("access_log", log[::3])
    source = sources.log_source_from_table(spark, inbox.path)
    start_profile_stream(
        source, tables, SAMPLE_CIPHER, store, inbox.checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    profiles.score_views(
        tables | {"access_log": make_df(spark, "access_log", log[::5])},
        SAMPLE_CIPHER,
        store,
    )
    profiles.replay_log(
        tables, SAMPLE_CIPHER, store, rates=dict.fromkeys(nights.DECAY_RATES, 0)
    )

    expected = odd.world.stored()
    expected.scores.clear()
    for request in odd.world.requests:
        expected.search(request)
        expected.view(odd.world, request)
    assert_rows_equal(store.read(SCORES), expected.rows())


def test_every_batch_job_publishes_its_changes(odd, live):
    profiles.score_likes(odd.tables, live)
    profiles.score_demands(odd.tables, live)
    profiles.score_demand_differences(odd.tables, live)
    profiles.score_snapshot(odd.tables, live, "visit", TODAY)
    assert_cells_match_export(live)
    profiles.score_views(odd.tables, SAMPLE_CIPHER, live)
    assert_cells_match_export(live)


def test_micro_batches_commit_during_interrupted_and_resumed_nightly_decay(
    spark, odd, log, live, stream
):
    assert nights.begin_night(live, NIGHT, parts=2) == 1
    stream(live, log[:15])
    assert nights.decay_part(live)
    stream(live, log[15:40])
    assert nights.apply_nightly_decay(Store(spark, live.folder.path), NIGHT) == 0
    assert nights.open_night(live.snapshot()) is None

    streamed_requests = (
        request for request in odd.world.requests if request.line_id < log[40][0]
    )
    assert_rows_equal(
        live.read(SCORES),
        odd.world.stored().night().serve(odd.world, streamed_requests).rows(),
    )
    assert_cells_match_export(live)


def test_decay_user_leaves_other_users_cells_unchanged(odd, live):
    user_id = max(odd.rows("stored_profile"), key=lambda row: row[-1])[0]
    version = live.snapshot().version
    other_cells = to_row_multiset(live.read(CELLS).filter(f"row_key != '{user_id}'"))
    nights.decay_user(live, "nobody")
    assert live.snapshot().version == version
    nights.decay_user(live, user_id)
    decayed_rows = [row for row in odd.rows("after_nightly_decay") if row[0] == user_id]
    assert_rows_equal(
        live.read(SCORES),
        decayed_rows + [row for row in odd.rows("stored_profile") if row[0] != user_id],
    )
    assert (
        to_row_multiset(live.read(CELLS).filter(f"row_key != '{user_id}'"))
        == other_cells
    )
    assert_cells_match_export(live)


def test_large_store_decays_by_bucket_and_skips_users_added_mid_run(
    spark, store, monkeypatch
):
    monkeypatch.setattr("porchlight.sources.store.BUCKET_BYTES", 8000)
    monkeypatch.setattr(nights, "core_count", lambda _: 6)
    populate_scores(store, 20_000)
    nights.begin_night(store, NIGHT, {"need": 0.5})
    new_users_df = make_df(
        spark, SCORES.schema, [(f"new {n}", "need", *[""] * 6, 7) for n in range(9)]
    )
    with store.transaction() as txn:
        nights.update_scores(
            txn, Keys(new_users_df.select("user_id")), lambda _: new_users_df
        )
    assert nights.decay_part(store)
    with nights.between_nights(store) as txn:
        assert_rows_equal(
            txn.read(SCORES).groupBy("score").count(), [(50, 20_000), (7, 9)]
        )


def test_decay_part_is_retried_on_commit_conflict(spark, store, monkeypatch):
    populate_scores(store, 5)
    nights.begin_night(store, NIGHT)

    def commit_conflicting_write(*_):
        monkeypatch.undo()
        nights.decay_user(Store(spark, store.folder.path), "3")

    monkeypatch.setattr(nights, "publish", commit_conflicting_write)
    nights.resume_pending_decay(store)
    assert_rows_equal(
        store.read(SCORES).select("user_id", "score"),
        [(str(n), 81 if n == 3 else 90) for n in range(5)],
    )


def test_compaction_does_not_block_writers(store, monkeypatch):
    populate_scores(store, 5)
    nights.decay_user(store, "3")
    original_merged = Transaction.merged

    def merge_with_concurrent_writer(txn, table):
        writer = threading.Thread(target=nights.decay_user, args=(store, "3"))
        writer.start()
        writer.join(60)
        assert not writer.is_alive()
        return original_merged(txn, table)

    monkeypatch.setattr("porchlight.sources.store.SEGMENTS_PER_MERGE", 2)
    monkeypatch.setattr(Transaction, "merged", merge_with_concurrent_writer)
    store.compact([SCORES])
    assert len(store.snapshot().segments[SCORES.name]) == 2
    assert_rows_equal(
        store.read(SCORES).select("user_id", "score"),
        [(str(n), 81 if n == 3 else 100) for n in range(5)],
    )


def test_nightly_decay_publishes_scores_without_merging_store_again(spark, store):
    populate_scores(store, 1000)
    profiles.enable_publishing(store)
    with traffic(spark) as metrics:
        nights.apply_nightly_decay(store, NIGHT)
    assert metrics["shuffled_rows"] < 1500
    assert_rows_equal(store.read(SCORES).groupBy("score").count(), [(90, 1000)])
    assert_cells_match_export(store)
