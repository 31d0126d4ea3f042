"""Example-based tests for scoring, resets and decay, and idempotency tests for the profile jobs."""

import math
from datetime import date, datetime
from random import Random

import pytest

from porchlight.jobs import profiles
from porchlight.jobs.layout import GATES, SCORES
from porchlight.jobs.nights import apply_nightly_decay
from porchlight.operators import decay, seen
from porchlight.operators.tag_match import find_top_matching_listings
from porchlight.plans.defaults import SAMPLE_CIPHER, TODAY
from porchlight.plans.profiles import create_store_from_cells
from porchlight.rules import POINTS, TAGS
from tests.helpers import assert_rows_equal, make_df, to_row_multiset, traffic


def tag(name: str, value: str, score: int) -> tuple:
    return "1", "tag", *(value if column == name else "" for column in TAGS), score


def need(values: str, score: int) -> tuple:
    return "1", "need", *values.split(","), score


@pytest.mark.parametrize(
    ("nights", "rate"),
    [(0, 0.1), (1, 0.55), (7, 0.1), (40, 0.01), (600, 0.1), (20, 0), (20, 1)],
)
def test_decay_floors_scores_after_each_night(spark, nights, rate):
    scores = [0, 1, 5, 50, 100, 10**15]
    profile_df = make_df(
        spark,
        SCORES.schema,
        [tag("block", str(n), score) for n, score in enumerate(scores, 1)],
    )
    for _ in range(nights):
        scores = [math.floor(score - score * rate) for score in scores]
    assert_rows_equal(
        decay.after_nights(profile_df, nights, {"block": rate}).select("score"),
        zip(scores),
    )


@pytest.mark.parametrize(
    ("nights", "rates"), [(-1, {}), (1, {"block": 1.5}), (1, {"colour": 0.1})]
)
def test_decay_rejects_invalid_arguments(spark, nights, rates):
    with pytest.raises(ValueError):
        decay.after_nights(make_df(spark, SCORES.schema), nights, rates)


def test_decay_applies_missed_nights_exactly_once(spark, store):
    with store.transaction() as txn:
        txn.replace(SCORES, make_df(spark, SCORES.schema, [tag("block", "8", 50)]))
    assert [apply_nightly_decay(store, date(2024, 3, day)) for day in (1, 1, 7, 3)] == [
        1,
        0,
        6,
        0,
    ]
    assert_rows_equal(store.read(SCORES), [tag("block", "8", 22)])


def test_changed_demand_resets_tag_values_shared_with_other_cities(spark, store):
    other_city_rows = [need("2,4,9,41,2,6", 1), tag("block", "9", 45)]
    with store.transaction() as txn:
        same_city_rows = [
            need("1,3,8,40,2,5", 1),
            tag("block", "8", 1),
            tag("bedrooms", "2", 54),
            tag("price", "5", 9),
        ]
        txn.replace(
            SCORES, make_df(spark, SCORES.schema, same_city_rows + other_city_rows)
        )
    demand = (1, 1, 1, "3", "8", "3", 3_000_000, 4_000_000, datetime(2024, 3, 1))
    profiles.score_demands(
        {
            "member_demand": make_df(spark, "member_demand", [demand]),
            "community": make_df(spark, "community"),
        },
        store,
    )
    reset_rows = [
        need("1,3,8,40,2,5", 0),
        tag("city", "1", 0),
        tag("district", "3", 0),
        tag("community", "40", 0),
    ]
    demand_rows = [
        need("1,3,8,,3,5", 1),
        tag("block", "8", 20),
        tag("bedrooms", "3", 20),
        tag("price", "5", 20),
    ]
    assert_rows_equal(
        store.read(SCORES),
        [*other_city_rows, *reset_rows, tag("bedrooms", "2", 0), *demand_rows],
    )


@pytest.mark.parametrize("steps_per_leg", [2, 5])
def test_removed_listing_counts_as_new_only_after_another_addition(
    spark, steps_per_leg
):
    daily_lists = [[1, 2], [1], [1, 2], [1, 3], [1, 2, 3]]
    steps_df = make_df(
        spark,
        "user_id int, source int, step int, ids array<bigint>",
        [(1, 1, *step) for step in enumerate(daily_lists)],
    )
    replayed_df = seen.replay(
        make_df(spark, "user_id int, source int, inventory_id bigint"),
        steps_df,
        5,
        steps_per_leg,
    )
    assert_rows_equal(
        seen.get_replay_additions(replayed_df).select("step", "inventory_id"),
        [(0, 1), (0, 2), (3, 3), (4, 2)],
    )


def test_chunked_replay_carries_state_between_chunks(spark, odd):
    daily_lists_df = seen.build_daily_lists(odd.tables["user_daily"])
    steps_df = daily_lists_df.selectExpr(
        "string(user_id) AS user_id", "source", "p_dt AS step", "ids"
    )
    stored_df = make_df(
        spark,
        "user_id string, source string, inventory_id bigint",
        odd.rows("stored_sets"),
    )
    chunked_df = seen.replay(stored_df, steps_df, steps_per_leg=4)
    single_pass_df = seen.replay(stored_df, steps_df, 30)
    assert chunked_df.count() > single_pass_df.count()
    assert_rows_equal(
        seen.get_replay_additions(chunked_df),
        [(str(user), *rest) for user, *rest in odd.rows("daily_finds")],
    )
    assert_rows_equal(
        seen.get_replay_changes(chunked_df), seen.get_replay_changes(single_pass_df)
    )


def test_scoring_jobs_are_idempotent(spark, odd):
    store = create_store_from_cells(spark, odd.folder, *profiles.ALL_PARTS)

    def run_scoring_jobs():
        profiles.score_likes(odd.tables, store)
        profiles.score_snapshot(odd.tables, store, "visit", TODAY)
        profiles.score_demands(odd.tables, store)
        profiles.score_demand_differences(odd.tables, store)
        return [to_row_multiset(store.read(table)) for table in profiles.ALL_PARTS]

    first_result = run_scoring_jobs()
    assert first_result == run_scoring_jobs()
    assert ("7", "visit", TODAY, None) in to_row_multiset(store.read(GATES))


def test_backfill_overwrites_existing_scores_using_custom_points(spark, odd, store):
    with store.transaction() as txn:
        txn.replace(SCORES, make_df(spark, SCORES.schema, [tag("block", "stale", 1)]))
    profiles.backfill(
        odd.tables, SAMPLE_CIPHER, store, dict.fromkeys(POINTS, {"city": 3})
    )
    rows = store.read(SCORES).collect()
    city_need_total = sum(
        row.score for row in rows if row.kind == "need" and row.city not in ("", "0")
    )
    assert (
        sum(row.score for row in rows if row.kind == "tag") == 3 * city_need_total > 0
    )


def test_scoring_after_backfill_leaves_scores_unchanged(odd, store):
    profiles.backfill(odd.tables, SAMPLE_CIPHER, store)
    backfilled_rows = store.read(SCORES).collect()
    profiles.score_searches(odd.tables, SAMPLE_CIPHER, store)
    profiles.score_views(odd.tables, SAMPLE_CIPHER, store)
    profiles.score_likes(odd.tables, store)
    profiles.score_snapshot(odd.tables, store, "visit", TODAY)
    assert_rows_equal(store.read(SCORES), backfilled_rows)


def test_interrupted_replay_resumes_from_last_commit(spark, odd, monkeypatch):
    store = create_store_from_cells(spark, odd.folder, *profiles.ALL_PARTS)
    original_remember, calls = profiles.remember, []

    def fail_before_second_commit(*args):
        calls.append(args)
        if len(calls) == 2:
            raise InterruptedError
        original_remember(*args)

    monkeypatch.setattr(profiles, "remember", fail_before_second_commit)
    with pytest.raises(InterruptedError):
        profiles.replay_log(odd.tables, SAMPLE_CIPHER, store, days_per_commit=4)
    for _ in range(2):
        profiles.replay_log(odd.tables, SAMPLE_CIPHER, store, days_per_commit=4)
    assert_rows_equal(store.read(SCORES), odd.world.stored().replay(odd.world).rows())


def test_grouped_matching_equals_brute_force_scoring(spark, all_tables_large):
    """Locations are non-hierarchical, as in dirty listing data, and the few distinct scores produce many ties."""
    rng = Random(0)
    listings = [
        (n // 2, n % 2, *(rng.choice(["", "0", "1", "2", "3"]) for _ in TAGS))
        for n in range(1500)
    ]
    keys = [
        (str(user), name, value)
        for user in range(30)
        for name in TAGS
        for value in "123"
    ]
    scores = {key: rng.choice([0, 0, 1, 5]) for key in rng.sample(keys, 250)}
    expected = []
    for user, city in ((user, value) for user, name, value in scores if name == "city"):
        city_listings = [row for row in listings if row[2] == city]
        points = {
            row[:2]: sum(scores.get((user, *value), 0) for value in zip(TAGS, row[2:]))
            for row in city_listings
        }
        top_listings = sorted(
            (key for key in points if points[key]),
            key=lambda key: (-points[key], key[1], key[0]),
        )[:4]
        expected += [
            (user, city, rank, *key, points[key])
            for rank, key in enumerate(top_listings, 1)
        ]
    rows = [(*key, score) for key, score in scores.items()]
    tag_scores_df = make_df(
        spark, "user_id string, tag string, tag_value string, score bigint", rows
    )
    listings_df = make_df(
        spark,
        f"inventory_id bigint, is_marketing int, {' string, '.join(TAGS)} string",
        listings,
    )
    assert_rows_equal(
        find_top_matching_listings(tag_scores_df, listings_df, 4), expected
    )


def test_matching_does_not_shuffle_user_group_or_user_listing_pairs(spark):
    """Each of 500 users has scores for all four location tags of 600 listings, which form 300 groups."""
    location_exprs = [f"'1' AS {name}" for name in TAGS[:4]]
    attribute_exprs = (
        "string(1 + id % 20) AS bedrooms",
        "string(1 + id DIV 20 % 15) AS price",
    )
    listings_df = spark.range(600).selectExpr(
        "id AS inventory_id", "0 AS is_marketing", *location_exprs, *attribute_exprs
    )
    tag_expr = f"explode(array{TAGS}) AS tag"
    tag_scores_df = spark.range(500).selectExpr(
        "string(id) AS user_id", tag_expr, "'1' AS tag_value", "1L AS score"
    )
    top_listings = [
        (0, 0, 6),
        (300, 0, 6),
        *((listing, 0, 5) for listing in range(1, 9)),
    ]
    expected = [
        (str(user), "1", rank, *entry)
        for user in range(500)
        for rank, entry in enumerate(top_listings, 1)
    ]
    with traffic(spark) as metrics:
        assert_rows_equal(
            find_top_matching_listings(tag_scores_df, listings_df, 10), expected
        )
    assert metrics["shuffled_rows"] < 20_000
