"""Tests that applying a day's gains and resets in a single aggregation matches the general code path."""

import random

from porchlight.jobs.layout import SCORES
from porchlight.operators import ledger
from tests.helpers import assert_rows_equal, make_df, traffic

RESETS_SCHEMA = "user_id string, city string, night int, epoch int"


def _keys(user_id: str) -> list[tuple]:
    need_keys = [
        (user_id, "need", city, "", "", "", rooms, "")
        for city in "123"
        for rooms in "12"
    ]
    return [
        *need_keys,
        *((user_id, "tag", "", "", "", "", rooms, "") for rooms in "123"),
    ]


def test_single_day_fast_path_matches_general_path_and_shuffles_fewer_rows(
    spark, all_tables_large, monkeypatch
):
    rng = random.Random(0)
    score_rows = []
    gain_rows = []
    reset_rows = []
    for user_id in map(str, range(200)):
        cities = rng.sample("123", rng.randrange(4))
        reset_rows += [
            (user_id, city, 0, epoch) for epoch, city in enumerate(cities, 1)
        ]
        score_rows += [
            (*key, rng.randrange(50)) for key in rng.sample(_keys(user_id), 6)
        ]
        gain_rows += [
            (*key, rng.randrange(5), 0, rng.randint(0, len(cities)))
            for key in rng.choices(_keys(user_id), k=4)
        ]
    gains_df = make_df(spark, f"{SCORES.schema}, night int, epoch int", gain_rows)
    inputs = (
        make_df(spark, SCORES.schema, score_rows),
        gains_df,
        make_df(spark, RESETS_SCHEMA, reset_rows),
    )

    with traffic(spark) as fast_path_metrics:
        fast_path_rows = ledger.apply_gains_and_resets(*inputs).collect()
    monkeypatch.setattr(ledger, "FEW_RESETS", 2)
    with traffic(spark) as general_path_metrics:
        assert_rows_equal(fast_path_rows, ledger.apply_gains_and_resets(*inputs))
    assert (
        fast_path_metrics["shuffled_rows"] < 0.8 * general_path_metrics["shuffled_rows"]
    )
