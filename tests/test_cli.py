"""Tests for the CLI, including the jobs that publish serving cells."""

from datetime import date

import pytest

from porchlight import cli, rules
from porchlight.jobs.layout import (
    CELLS,
    PREDICTIONS,
    RELAYED_LOG,
    SCORES,
    SERVING,
    SUGGESTIONS,
    TAG_SUGGESTIONS,
)
from porchlight.operators import profile_cells
from porchlight.sources.store import Store
from porchlight.streaming.cooccurrence import read_matrices
from tests.helpers import assert_rows_equal, make_df
from tests.model import IV, KEY


def run(command: str, **options) -> None:
    flags = (
        f"--{name}" if value is True else f"--{name}={value}"
        for name, value in options.items()
    )
    cli.main([command, *flags])


@pytest.fixture
def history(tmp_path):
    path = tmp_path / "history.txt"
    path.write_text(
        "1\t9\t2\n1\t10\t1\n1\t10\tx\n2\t9\t1\n2\t10\t3\n2\t011\t4\n3\t5\t1\nguest\t9\n\n"
    )
    return path


def test_neighbour_jobs_share_a_table_and_can_be_rerun(store, history, capsys):
    for _ in range(2):
        run("item-neighbours", history=history, store=store.folder.path)
    run("user-neighbours", history=history, store=store.folder.path, numeric=True)
    assert capsys.readouterr().out.splitlines() == [
        "3 rows written",
        "3 rows written",
        "4 rows written",
    ]
    assert_rows_equal(
        store.read(SERVING),
        [
            ("9", *rules.LISTING_NEIGHBOURS_CELL, "9:10:2,9:011:1"),
            ("10", *rules.LISTING_NEIGHBOURS_CELL, "10:9:2,10:011:1"),
            ("011", *rules.LISTING_NEIGHBOURS_CELL, "011:10:1,011:9:1"),
            ("1", *rules.USER_NEIGHBOURS_CELL, "1:2:2"),
            ("2", *rules.USER_NEIGHBOURS_CELL, "2:1:2"),
            (
                "1",
                *rules.USER_SUGGESTIONS_CELL,
                "1:0:0:9:2,1:0:0:10:0,1:0:0:10:1,1:2:2:9:1,1:2:2:10:3,1:2:2:11:4",
            ),
            (
                "2",
                *rules.USER_SUGGESTIONS_CELL,
                "2:0:0:9:1,2:0:0:10:3,2:0:0:11:4,2:1:2:9:2,2:1:2:10:1",
            ),
        ],
    )


def test_output_cell_names_are_configurable(store, history):
    run("item-neighbours", history=history, store=store.folder.path, cell="a:b")
    run(
        "user-neighbours",
        history=history,
        store=store.folder.path,
        cell="c:d",
        **{"suggestions-cell": "e:f:g"},
    )
    cell_names_df = store.read(SERVING).select("col_family", "qualifier").distinct()
    assert_rows_equal(cell_names_df, [("a", "b"), ("c", "d"), ("e", "f:g")])


def test_history_export_is_idempotent_and_feeds_batch_and_streaming_jobs(
    spark, odd, tmp_path, monkeypatch
):
    for name, value in zip(cli.CIPHER_ENV_VARS, (KEY, IV)):
        monkeypatch.setenv(name, value.decode())
    export_dir = tmp_path / "history"
    for _ in range(2):
        run("export-history", tables=odd.folder, target=export_dir)
    lines_df = spark.read.text(str(export_dir / "listing"))
    assert lines_df.count() == lines_df.distinct().count() > 0

    run("item-neighbours", history=export_dir / "listing/*", store=tmp_path / "cells")
    run(
        "stream-cooccurrence",
        history=export_dir,
        store=tmp_path / "pairs",
        checkpoint=tmp_path / "offsets",
        once=True,
    )
    pairs = read_matrices(Store(spark, tmp_path / "pairs")).collect()
    assert {pair.feed for pair in pairs} == {"listing", "community"}
    entries_df = (
        Store(spark, tmp_path / "cells")
        .read(SERVING)
        .selectExpr("explode(split(cell_value, ','))")
    )
    assert_rows_equal(
        entries_df,
        [
            (f"{item}:{neighbour}:{count}",)
            for feed, item, neighbour, count in pairs
            if feed == "listing"
        ],
    )


def test_saved_model_is_reused_for_predictions_and_suggestions(
    spark, store, history, tmp_path
):
    model_options = {"model": tmp_path / "model", "target": store.folder.path}
    make_df(
        spark, "user_id bigint, item_id bigint", [(2, 11), (2, 11), (2, 404)]
    ).write.parquet(str(tmp_path / "pairs"))
    with pytest.raises(FileNotFoundError):
        run("suggest-listings", **model_options)
    run(
        "train-model",
        history=history,
        model=model_options["model"],
        factors=4,
        iterations=5,
    )
    run("predict-ratings", pairs=tmp_path / "pairs", **model_options)
    run("suggest-listings", users=tmp_path / "pairs", length=1, **model_options)
    assert store.read(PREDICTIONS).collect() == [(2, 11, pytest.approx(4, abs=0.2))]
    assert store.read(SUGGESTIONS).collect() == [(2, 1, 11, pytest.approx(4, abs=0.2))]


def test_profiles_are_imported_exported_and_decayed(spark, odd, tmp_path):
    run("import-profiles", tables=odd.folder, store=tmp_path / "profiles")
    run("export-profiles", store=tmp_path / "profiles", target=tmp_path / "cells")
    run("decay-cells", store=tmp_path / "cells", night="2024-03-10", rate="need=0.1")
    assert_rows_equal(
        profile_cells.read_scores(Store(spark, tmp_path / "cells").read(CELLS)),
        odd.rows("after_nightly_decay"),
    )


def test_profile_store_is_matched_to_listings_and_decayed_in_parts(
    spark, odd, store, tmp_path
):
    run("import-profiles", tables=odd.folder, store=store.folder.path)
    run(
        "suggest-by-tags",
        store=store.folder.path,
        tables=odd.folder,
        target=tmp_path / "matched",
    )
    assert_rows_equal(
        Store(spark, tmp_path / "matched").read(TAG_SUGGESTIONS),
        odd.rows("matching_listings"),
    )
    run("decay-user", store=store.folder.path, user="nobody")
    run("decay-profiles", store=store.folder.path, night="2024-03-10", parts=2)
    assert_rows_equal(store.read(SCORES), odd.rows("after_nightly_decay"))


def test_tuned_model_is_reused_in_later_runs(store, history, tmp_path, capsys):
    run(
        "tune-model",
        history=history,
        model=tmp_path / "model",
        sizes=2,
        regularisations=0.1,
    )
    assert "baseline_rmse" in capsys.readouterr().out
    run(
        "suggest-listings", model=tmp_path / "model", target=store.folder.path, length=1
    )
    assert_rows_equal(store.read(SUGGESTIONS).select("user_id"), zip([1, 2, 3]))


def test_external_producer_records_are_relayed_from_starting_offset(
    spark, inbox, store
):
    inbox.rows(
        "value binary, partition int, offset bigint",
        [(b"early", 0, 4), (b"late", 0, 5)],
    )
    consumer_options = {
        "store": store.folder.path,
        "checkpoint": inbox.checkpoint,
        "start": "0:5",
    }
    run("relay-log", topic=f"records:{inbox.path}", once=True, **consumer_options)
    assert_rows_equal(store.read(RELAYED_LOG).select("line"), [("late",)])


def test_ship_log_is_idempotent(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "access.20240301.log").write_text("a\n\nb\n")
    for _ in range(2):
        run(
            "ship-log",
            logs=tmp_path / "logs",
            topic=tmp_path / "topic",
            checkpoint=tmp_path / "position",
            once=True,
        )
    consumer_options = {
        "store": tmp_path / "raw",
        "checkpoint": tmp_path / "offsets",
        "start": "earliest",
    }
    run("relay-log", topic=tmp_path / "topic", once=True, **consumer_options)
    expected = [
        (date(2024, 3, 1), None, line_no, line)
        for line_no, line in enumerate(["a", "", "b"], 1)
    ]
    assert_rows_equal(
        Store(spark, tmp_path / "raw").read(RELAYED_LOG).drop("line_id"), expected
    )


def test_token_key_is_read_from_environment(odd, store, monkeypatch, capsys):
    monkeypatch.delenv(cli.CIPHER_ENV_VARS[0], raising=False)
    with pytest.raises(SystemExit, match=cli.CIPHER_ENV_VARS[0]):
        run("audit-log", tables=odd.folder, store=store.folder.path)
    for name, value in zip(cli.CIPHER_ENV_VARS, (KEY, IV)):
        monkeypatch.setenv(name, value.decode())
    run("audit-log", tables=odd.folder, store=store.folder.path)
    assert sum(
        int(line.split("\t")[2]) for line in capsys.readouterr().out.splitlines()
    ) == len(odd.world.lines)


def test_named_query_result_is_written_to_parquet(spark, odd, tmp_path):
    run(
        "query",
        name="listings.best_grades",
        tables=odd.folder,
        output=tmp_path / "grades",
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "grades")), odd.rows("best_grades")
    )
