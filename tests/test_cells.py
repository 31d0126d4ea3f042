"""The cell table and the JSON inside it. The broken cells are made up for the tests."""

from datetime import date, datetime

import pytest

from porchlight.functions.json_text import json_object
from porchlight.jobs import cells as jobs
from porchlight.jobs import profiles
from porchlight.jobs.layout import CELLS
from porchlight.operators import cells, profile_cells
from porchlight.operators.cells import CellFilter
from porchlight.sources.store import Store
from tests.helpers import assert_expression_cases, assert_rows_equal, make_df

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 2, 1)


def _cells(spark, *rows):
    return make_df(spark, "profile_cells", [(*row, EARLY)[:5] for row in rows])


def test_json_object_parses_only_a_single_complete_object(spark):
    malformed = (
        "",
        "null",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1}}',
        '{"a":1},{"a":1}',
        '{"a":1}]}',
        "{'a':1}",
        '{"b":NaN,"a":1}',
    )
    malformed += (
        '{"a":"1"}],"x":[',
        '{"a":"1"}],"closed":true}',
        '{"a":1},"x":{}',
        '{"a":1}},"x":{"y":1',
        '{"a":1}}}',
    )
    assert_expression_cases(
        spark,
        json_object("given")["a"],
        {' { "a" : 1 } ': "1", '{"a":"1"}': "1"} | dict.fromkeys(malformed),
    )


def test_duplicate_needs_are_merged_and_serialized_in_order(spark):
    needs_json = '{"a":{"price":5,"city":"1","cnt":1},"b":{"city":"1","price":"5","cnt":"1"},"c":{"cnt":"x"},"d":"{}","e":7}'
    cells_df = _cells(
        spark,
        ("u", "needs", "actionNeeds", needs_json),
        ("u", "tags", "block", '{"9":0,"10":"5","0":"1","é\\n":1}'),
    )
    assert_rows_equal(
        profile_cells.write_scores(profile_cells.read_scores(cells_df)).select(
            "cell_value"
        ),
        [
            ('{"0":{"cnt":"0"},"1":{"city":"1","price":"5","cnt":"2"}}',),
            ('{"10":"5","9":"0","é\\n":"1"}',),
        ],
    )


def test_profile_store_round_trips_through_export_and_import(spark, odd, tmp_path):
    source_store, export_store, restored_store = (
        Store(spark, tmp_path / name) for name in ("first", "cells", "second")
    )
    profiles.import_cells(cells.current(odd.tables["profile_cells"]), source_store)
    profiles.export_cells(source_store, export_store)
    profiles.import_cells(export_store.read(CELLS), restored_store)
    for table in profiles.ALL_PARTS:
        assert not source_store.read(table).isEmpty()
        assert_rows_equal(restored_store.read(table), source_store.read(table))


@pytest.mark.parametrize(
    ("sign", "passing"),
    [("=", "b"), ("!=", "ac"), ("<", "a"), ("<=", "ab"), (">", "c"), (">=", "bc")],
)
def test_cells_are_compared_as_bytes(spark, sign, passing):
    cells_df = _cells(
        spark,
        ("a", "f", "q", "10"),
        ("b", "f", "q", "9"),
        ("c", "f", "q", "90"),
        ("d", "f", "other", ""),
    )
    matched_df = cells.scan_where(
        cells_df,
        comparisons=[CellFilter(("f", "q"), sign, "9", required=True)],
        limit=None,
    )
    assert_rows_equal(matched_df.select("row_key"), zip(passing))


def test_rejects_unknown_filter_operator_and_scan_mode(spark):
    with pytest.raises(ValueError):
        CellFilter(("f", "q"), "~", "")
    with pytest.raises(ValueError):
        cells.scan_where(_cells(spark), mode="most")


@pytest.mark.usefixtures("all_tables_large")
def test_merge_ignores_stale_writes_and_delete_is_idempotent(spark, store):
    jobs.merge_writes(
        _cells(
            spark,
            ("a", "f", "q", "new", LATE),
            ("a", "f", "r", "x"),
            ("b", "f", "q", "y"),
        ),
        store,
    )
    jobs.merge_writes(_cells(spark, ("a", "f", "q", "old")), store)
    deletes_df = _cells(
        spark,
        ("b", "", "", ""),
        ("b", "f", "q", ""),
        ("a", "f", "r", ""),
        ("z", "f", "q", ""),
    )
    for _ in range(2):
        jobs.delete(deletes_df, store)
        assert_rows_equal(store.read(CELLS), [("a", "f", "q", "new", LATE)])


def test_decay_is_applied_once_per_user_per_night(spark, store):
    unaffected_cells = [
        ("a", "tags", "orientation", '{"south":"50"}'),
        ("a", "dimension", "linkInventorys", "{"),
    ]
    score_cells = [
        (user_id, "tags", tag, '{"1":"50"}')
        for user_id in "ab"
        for tag in ("block", "price")
    ]
    jobs.merge_writes(_cells(spark, *unaffected_cells, *score_cells), store)
    for user_id in ("a", "a", None, None, "b"):
        jobs.decay_profiles(store, date(2024, 3, 1), {"price": 0.5}, user_id)
    decayed_cells = [
        (*row[:3], '{"1":"45"}' if row[2] == "block" else '{"1":"25"}')
        for row in score_cells
    ]
    assert_rows_equal(
        store.read(CELLS).drop("written_at"), unaffected_cells + decayed_cells
    )
