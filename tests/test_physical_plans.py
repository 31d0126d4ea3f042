"""Tests for the physical plan properties that large-scale runs depend on."""

import re
from datetime import date, datetime

import pytest

from porchlight.jobs.layout import SEEN
from porchlight.operators import listings, seen
from porchlight.plans import behaviour, cells, history, logs, profiles
from porchlight.plans.defaults import SAMPLE_CIPHER
from porchlight.sources.keys import Keys
from tests.helpers import assert_rows_equal, make_df


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        logs.parsed_lines,
        logs.agent_columns,
        logs.line_days,
        history.clean_history,
        behaviour.demand_tiers,
    ],
)
def test_parsing_uses_no_shuffles_or_python_udfs(spark, odd, capsys, query):
    plan = get_physical_plan(query(spark, odd.folder), capsys)
    assert count_shuffles(plan) == 0
    assert "Python" not in plan


@pytest.mark.usefixtures("all_tables_large")
def test_log_is_scanned_once_and_filtered_before_decryption_and_shuffle(
    spark, odd, capsys
):
    assert (
        count_shuffles(
            get_physical_plan(logs.valid_requests(spark, odd.folder), capsys)
        )
        == 0
    )
    bottom_up_plan = get_physical_plan(logs.views(spark, odd.folder), capsys).partition(
        "\n\n"
    )[2]
    assert bottom_up_plan.count("access_log.parquet") == 1
    assert (
        bottom_up_plan.index("inventory/detail")
        < bottom_up_plan.lower().index("decrypt")
        < bottom_up_plan.index("Exchange")
    )


def test_plans_do_not_expose_token_key(spark, odd, capsys):
    requests_df = logs.valid_requests(spark, odd.folder)
    requests_df.collect()
    requests_df.explain("extended")
    plans = capsys.readouterr().out.lower()
    assert "decrypt" in plans
    assert (
        SAMPLE_CIPHER.key.hex() not in plans and SAMPLE_CIPHER.key.decode() not in plans
    )


def test_per_user_transformations_reuse_import_shuffle(spark, odd, capsys):
    queries = (
        profiles.stored_profile,
        profiles.ranked_tags,
        profiles.ranked_needs,
        profiles.after_missed_nights,
    )
    assert {
        count_shuffles(get_physical_plan(query(spark, odd.folder), capsys))
        for query in queries
    } == {2}


def test_watermark_and_column_family_filters_are_pushed_down(spark, odd, capsys):
    changed_df = listings.filter_changed_since(
        odd.tables["inventory"], datetime(2024, 3, 1)
    ).select("id")
    plan = get_physical_plan(changed_df, capsys)
    assert "GreaterThan(updated_at,2024-03-01T00:00)" in plan
    assert "price" not in plan
    assert "EqualTo(col_family,tags)" in get_physical_plan(
        cells.get_tag_cells_for_users_with_likes(spark, odd.folder), capsys
    )


def test_daily_snapshot_read_uses_partition_pruning(spark, odd, tmp_path, capsys):
    odd.tables["user_daily"].write.partitionBy("p_dt").parquet(str(tmp_path / "daily"))
    plan = get_physical_plan(
        seen.get_sets_for_day(
            spark.read.parquet(str(tmp_path / "daily")), date(2024, 3, 9)
        ),
        capsys,
    )
    assert re.search(r"PartitionFilters: .*= 2024-03-09", plan)


@pytest.mark.parametrize(
    ("listed", "picked_by"), [(10, "In(user_id, [7,8])"), (0, "LeftSemi")]
)
def test_key_lookup_prunes_buckets_and_filters_before_shuffle(
    spark, store, monkeypatch, capsys, listed, picked_by
):
    monkeypatch.setattr("porchlight.sources.store.BUCKET_BYTES", 8000)
    monkeypatch.setattr("porchlight.sources.keys.MAX_LISTED_KEYS", listed)
    for df in (
        spark.range(20_000).selectExpr("id", "'like'", "1"),
        make_df(spark, SEEN.schema, [("7", "like", 2)]),
    ):
        with store.transaction() as txn:
            txn.upsert(SEEN, df.toDF(*SEEN.types))
    matched_df = store.snapshot().read(
        SEEN, Keys(make_df(spark, "user_id string", ["7", "8"]))
    )
    assert_rows_equal(
        matched_df, [("7", "like", 1), ("7", "like", 2), ("8", "like", 1)]
    )
    scanned_buckets, all_buckets = (
        {*re.findall(r"bucket=\d+", str(df.inputFiles()))}
        for df in (matched_df, store.read(SEEN))
    )
    assert len(scanned_buckets) <= 2 and len(all_buckets) >= 8
    bottom_up_plan = get_physical_plan(matched_df.select("*"), capsys).partition(
        "\n\n"
    )[2]
    assert bottom_up_plan.index(picked_by) < bottom_up_plan.index("hashpartitioning")
