"""Tests for price tiers, pagination and the listing index."""

import random
from collections import Counter
from datetime import datetime

import pytest

from porchlight.functions.tiers import index_tier, profile_tier
from porchlight.operators import listings
from porchlight.operators.frames import with_group_row_number
from porchlight.plans import listings as plans
from tests.helpers import assert_expression_cases, assert_rows_equal, make_df

MARK = datetime(2024, 3, 1)
START = datetime(2024, 3, 11)


def test_profile_and_index_tiers_differ_at_boundaries(spark):
    prices = (
        None,
        -1,
        0,
        1_499_999,
        1_500_000,
        10_000_000,
        1_000_000_000,
        10_000_000_000,
    )
    assert_expression_cases(
        spark,
        profile_tier("given"),
        dict(zip(prices, (None, None, 1, 1, 2, 9, None, None))),
        "bigint",
    )
    assert_expression_cases(
        spark,
        index_tier("given"),
        dict(zip(prices, (None, None, 1, 1, 1, 8, 9, None))),
        "bigint",
    )


def test_group_row_number_handles_full_bigint_range(spark):
    rng = random.Random(0)
    ids = sorted(
        {
            rng.randrange(-(2**bits), 2**bits)
            for bits in (4, 21, 43, 63)
            for _ in range(100)
        }
        | {-(2**63), 2**63 - 1}
    )
    expected = [
        (group, value, row_number)
        for group in (1, 2)
        for row_number, value in enumerate(ids[::group])
    ]
    df = make_df(spark, "kind int, id bigint", rng.sample(expected, len(expected)))
    assert_rows_equal(with_group_row_number(df, ["kind"], "id", "place"), expected)


def test_marketing_ranks_are_uniform_and_deterministic(spark):
    inventory_df = make_df(
        spark,
        "marketing_inventory",
        [{"id": 5 * n, "created_at": MARK, "updated_at": MARK} for n in range(2000)],
    )

    def collect_ranks(df, seed):
        return dict(
            listings.build_marketing_index(df, seed)
            .select("inventory_id", "inventory_type_id")
            .collect()
        )

    baseline_ranks = collect_ranks(inventory_df, 1)
    assert (
        baseline_ranks
        == collect_ranks(inventory_df.repartition(3), 1)
        != collect_ranks(inventory_df, 2)
    )
    assert Counter(baseline_ranks.values()) == pytest.approx(
        dict.fromkeys(range(5), 400), rel=0.2
    )


def test_marketing_index(spark, data):
    tiers = {row[0]: row[-1] for row in data.rows("price_tiers") if row[1] == 1}
    timestamped_rows = [
        row
        for row in data.tables["marketing_inventory"].collect()
        if row.created_at and row.updated_at
    ]
    expected = [
        (
            *row[:6],
            row.price,
            tiers[row.id],
            "0",
            1,
            2,
            2,
            row.updated_at,
            1,
            row.provider_id,
        )
        for row in timestamped_rows
    ]
    assert_rows_equal(
        plans.build_marketing_listing_index(spark, data.folder).drop(
            "inventory_type_id"
        ),
        expected,
    )
