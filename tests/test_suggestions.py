"""Tests for co-occurrence and suggestions: a worked example, skewed data and approximate algorithms."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from porchlight.operators import cooccurrence, history, suggestions
from porchlight.operators.minhash import LshConfig, find_approximate_neighbours
from porchlight.operators.sparse import PartitionLimits
from porchlight.plans import history as plans
from porchlight.rules import USER_NEIGHBOURS_CELL, USER_SUGGESTIONS_CELL
from porchlight.sources.scratch import materialize
from tests.helpers import assert_rows_equal, make_df, traffic

HISTORY_SCHEMA = "user_id bigint, item_id bigint, cnt int"
EXAMPLE_HISTORY = [
    (1, 10, 2),
    (1, 20, 1),
    (2, 10, 1),
    (2, 20, 3),
    (2, 30, 4),
    (3, 30, 1),
    (4, 40, 1),
]
TINY_LIMITS = PartitionLimits(tile_terms=60, hub_terms=60, long_list=5, lane_rows=7)


def test_worked_example(spark):
    history_df = make_df(spark, HISTORY_SCHEMA, EXAMPLE_HISTORY)
    pairs_df = cooccurrence.find_neighbours(
        cooccurrence.memberships(history_df.union(history_df), "user_id", "item_id")
    ).rows()
    assert_rows_equal(
        pairs_df,
        [(10, 20, 2), (20, 10, 2), (10, 30, 1), (30, 10, 1), (20, 30, 1), (30, 20, 1)],
    )
    own_rows = [
        (user, 0, 0, item, cnt) for user, item, cnt in EXAMPLE_HISTORY if user != 4
    ]
    suggested_rows = [
        (1, 2, 2, 10, 1),
        (1, 2, 2, 20, 3),
        (1, 2, 2, 30, 4),
        (2, 1, 2, 10, 2),
        (2, 1, 2, 20, 1),
    ]
    assert_rows_equal(
        suggestions.suggest_from_neighbours(history_df), own_rows + suggested_rows
    )


def test_separator_is_not_treated_as_regex(spark):
    lines_df = make_df(
        spark, "line string", [("a|b|3",), ("a|b|2.0|x",), ("a||1",), ("a\tb",), ("",)]
    )
    assert_rows_equal(history.clean(lines_df, "|"), [("a", "b", 3), ("a", "b", None)])


@pytest.mark.parametrize(
    ("statement", "operator"),
    [
        ("unseen_suggestions", suggestions.unseen_from_neighbours),
        ("item_suggestions", suggestions.unseen_from_items),
    ],
)
def test_unseen_suggestions_are_exact_with_skew_handling(
    spark, odd, statement, operator
):
    assert_rows_equal(
        operator(
            history.clean(plans.read_listing_lines(spark, odd.folder)), 10, TINY_LIMITS
        ),
        odd.rows(statement),
    )


def test_neighbour_suggestions_are_exact_with_skew_handling(spark, odd):
    history_df = history.clean(plans.read_listing_lines(spark, odd.folder))
    assert_rows_equal(
        suggestions.suggest_from_neighbours(history_df, TINY_LIMITS),
        odd.rows("neighbour_suggestions"),
    )


def test_avoids_pair_explosion_for_multiple_crawlers(spark):
    """A full self-join of 20 crawlers with 12,000 listings each would produce 2.9 billion rows."""
    memberships_df = spark.range(240_000).selectExpr(
        "id DIV 12000 AS basket", "id % 12000 AS member"
    )
    neighbours_df = cooccurrence.find_neighbours(memberships_df, top=2).ranked()
    assert_rows_equal(
        neighbours_df.filter("source IN (0, 9)"),
        [(0, 1, 1, 20), (0, 2, 2, 20), (9, 1, 0, 20), (9, 2, 1, 20)],
    )


def test_avoids_pair_explosion_for_overlapping_histories(spark):
    """50,000 users share listings 1 and 2 and have one unique listing each, giving 2.5 billion neighbour pairs."""
    users_df = spark.range(50_000)
    history_df = users_df.selectExpr(
        "id AS user_id", "explode(array(1L, 2L, id + 10)) AS item_id", "int(id) AS cnt"
    )
    counts_df = (
        suggestions.unseen_from_neighbours(history_df, 2)
        .groupBy("rank", "item_id", "neighbour_id", "similarity")
        .count()
    )
    expected = {
        (1, 49_999): 49_999,
        (1, 49_998): 1,
        (2, 49_998): 49_998,
        (2, 49_997): 2,
    }
    assert_rows_equal(
        counts_df,
        [
            (rank, neighbour + 10, neighbour, 2, count)
            for (rank, neighbour), count in expected.items()
        ],
    )


def test_avoids_pair_explosion_for_single_crawler(spark):
    """A full self-join of the crawler's 60,000 listings would produce 3.6 billion rows."""
    memberships_df = spark.range(120_000).selectExpr(
        "if(id < 60000, -1, id DIV 2) AS basket", "id % 60000 AS member"
    )
    neighbours_df = cooccurrence.find_neighbours(memberships_df, top=2).ranked()
    assert_rows_equal(
        neighbours_df.filter("source IN (0, 59999)"),
        [(0, 1, 1, 2), (0, 2, 2, 1), (59999, 1, 59998, 2), (59999, 2, 0, 1)],
    )


def test_avoids_pair_explosion_for_identical_histories(spark):
    """Users 0 to 49,999 all have listings 1 and 2, giving 2.5 billion neighbour pairs."""
    identical_df = spark.range(100_000).selectExpr(
        "id DIV 2 AS user_id", "id % 2 + 1 AS item_id", "int(id DIV 2) AS cnt"
    )
    history_df = identical_df.union(
        make_df(spark, HISTORY_SCHEMA, [(60_000, item, 7) for item in (1, 2, 3)])
    )
    suggestions_df = suggestions.suggest_from_neighbours(history_df).filter(
        "similarity > 0"
    )
    assert_rows_equal(
        suggestions_df.groupBy("neighbour_id", "similarity", "item_id", "cnt").agg(
            F.count("*"), F.min("user_id")
        ),
        [
            *((0, 2, item, 0, 50_000, 1) for item in (1, 2)),
            *((1, 2, item, 1, 1, 0) for item in (1, 2)),
            (60_000, 2, 3, 7, 50_000, 0),
        ],
    )


def test_coverage_is_zero_for_empty_input(spark):
    assert_rows_equal(
        suggestions.compute_coverage(history.fields(make_df(spark, "line string"))),
        [(0,) * 7],
    )


def _recall(neighbours, exact_scores: Counter, k: int = 10) -> float:
    scores_by_user = defaultdict(list)
    for (user, _), score in exact_scores.items():
        scores_by_user[user] += [score] * (score > 1)
    top_scores = {
        user: sorted(scores, reverse=True)[:k]
        for user, scores in scores_by_user.items()
    }
    rankings = defaultdict(list)
    for user, rank, neighbour, score in sorted(neighbours):
        assert score == exact_scores[user, neighbour] > 1
        rankings[user].append((-score, neighbour))
        assert rank == len(rankings[user]) <= k
    assert all(entries == sorted(set(entries)) for entries in rankings.values())
    return sum(score >= top_scores[user][-1] for user, _, _, score in neighbours) / sum(
        map(len, top_scores.values())
    )


def test_approximate_neighbours_with_several_popular_listings(spark):
    rng = random.Random(0)
    viewers = {
        item: [user for user in range(400) if rng.random() < 0.5 / item**0.7]
        for item in range(1, 150)
    }
    memberships_df = make_df(
        spark,
        "basket bigint, member bigint",
        [(item, user) for item, users in viewers.items() for user in users],
    )
    neighbours = find_approximate_neighbours(
        memberships_df,
        10,
        LshConfig(tile=100, exact_terms=100, max_baskets=8, trials=40),
    ).collect()
    assert (
        _recall(
            neighbours,
            Counter(
                pair for users in viewers.values() for pair in permutations(users, 2)
            ),
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("users", "listings", "crawlers"), [(6000, 40, 0), (16_000, 12, 0), (3000, 60, 20)]
)
def test_approximate_neighbours_when_every_listing_is_popular(
    spark, users, listings, crawlers
):
    """Each non-crawler user has four listings, so in the second case every listing has over 5,000 viewers."""
    viewed = np.random.default_rng(0).random((users, listings)).argsort(axis=1) < 4
    viewed[users - crawlers :] = True
    memberships_df = make_df(
        spark, "member bigint, basket bigint", np.argwhere(viewed).tolist()
    )
    neighbours = (
        find_approximate_neighbours(memberships_df, 10).filter("source < 300").collect()
    )
    exact_scores = viewed[:300].astype(int) @ viewed.T - listings * np.eye(
        300, users, dtype=int
    )
    assert all(row.score == exact_scores[row.source, row.target] for row in neighbours)
    tenth_best = np.sort(exact_scores)[:, -10]
    assert sum(row.score >= tenth_best[row.source] for row in neighbours) >= 0.99 * 3000


def _assert_best_scores(spark, viewed: np.ndarray, **sizes: int) -> None:
    """Assert that each user in a user-by-listing matrix gets distinct neighbours with the exact top-10 scores."""
    memberships_df = make_df(
        spark, "member bigint, basket bigint", np.argwhere(viewed).tolist()
    )
    neighbours = find_approximate_neighbours(
        memberships_df, 10, LshConfig(**sizes)
    ).collect()
    user_ids, ranks, neighbour_ids, scores = np.array(neighbours).T
    exact_scores = viewed.astype(np.float32) @ viewed.T
    np.fill_diagonal(exact_scores, 0)
    exact_scores[exact_scores < 2] = 0
    top_scores = -np.sort(-exact_scores)[:, :10]
    assert len(set(zip(user_ids, neighbour_ids))) == len(neighbours)
    assert (scores == exact_scores[user_ids, neighbour_ids]).all()
    hits = np.count_nonzero(scores >= top_scores[user_ids, -1])
    expected_hits = np.count_nonzero(top_scores)
    assert hits == expected_hits
    assert (scores == top_scores[user_ids, ranks - 1]).all()


@pytest.mark.parametrize(
    ("brokers", "each", "listings", "sizes"),
    [
        (60, 50, 200, {"exact_terms": 20, "max_baskets": 8}),
        (200, 8, 16, {"exact_terms": 20}),
        (300, 1100, 4000, {}),
    ],
    ids=["many_listings", "many_pairs_of_listings", "hundreds_of_brokers"],
)
def test_top_scores_are_exact_with_high_activity_brokers(
    spark, brokers, each, listings, sizes
):
    """2,000 users have five listings each, while every broker has a larger random subset of the popular listings."""
    listings_per_user = np.repeat([5, each], [2000, brokers])
    viewed = (
        np.random.default_rng(0)
        .random((len(listings_per_user), listings))
        .argsort(axis=1)
        < listings_per_user[:, None]
    )
    _assert_best_scores(spark, viewed, **sizes)


def test_users_with_identical_histories_are_nearest_neighbours(spark):
    """30 users have the same ten listings, and 120 more active users each lack one of those ten."""
    viewed = np.ones((150, 12), bool)
    viewed[:30, 10:] = False
    viewed[np.arange(30, 150), np.arange(120) % 10] = False
    _assert_best_scores(spark, viewed, exact_terms=20)


def _make_dense_history(
    spark, num_users: int, listings_per_user: int = 12, num_listings: int = 40
):
    """Sample a few popular listings per user and return the count matrix and its history DataFrame."""
    rng = np.random.default_rng(0)
    counts = (
        rng.random((num_users, num_listings)).argsort(axis=1) < listings_per_user
    ) * rng.integers(1, 9, (num_users, num_listings))
    columns = [*np.nonzero(counts), counts[counts > 0].astype(np.int32)]
    return counts, materialize(
        spark.createDataFrame(pa.table(columns, ["user_id", "item_id", "cnt"]))
    )


def test_lsh_adds_bands_until_target_recall_is_reached(spark, caplog):
    counts, history_df = _make_dense_history(spark, 6000)
    lsh_config = LshConfig(first_bands=2, tile=500)
    viewed = np.sign(counts)
    with caplog.at_level("INFO", "porchlight"):
        neighbours = (
            find_approximate_neighbours(
                suggestions.to_user_memberships(history_df), 10, lsh_config
            )
            .filter("source % 50 = 0")
            .collect()
        )
    assert "4 bands" in caplog.text and "16 bands" not in caplog.text
    exact_scores = viewed[::50] @ viewed.T - 99 * np.eye(6000, dtype=np.int8)[::50]
    assert all(
        row.score == exact_scores[row.source // 50, row.target] for row in neighbours
    )
    tenth_best = np.sort(exact_scores)[:, -10]
    assert (
        0.9
        <= sum(row.score >= tenth_best[row.source // 50] for row in neighbours)
        / (10 * len(exact_scores))
        < 1
    )
    rerun_df = find_approximate_neighbours(
        suggestions.to_user_memberships(history_df.repartition(3)), 10, lsh_config
    )
    assert_rows_equal(rerun_df.filter("source % 50 = 0"), neighbours)


@pytest.mark.parametrize(
    ("users", "each", "listings"), [(8000, 12, 40), (3000, 3, 200), (400, 10, 16)]
)
def test_threshold_search_matches_brute_force(spark, users, each, listings):
    """The last case leaves only six listings unseen, so no threshold yields a full top 10 for any user."""
    counts, history_df = _make_dense_history(spark, users, each, listings)
    expected, viewed = [], np.sign(counts)
    for user in range(0, users, 50):
        scores = (viewed @ viewed[user])[:, None] * viewed
        best_neighbours = scores.argmax(axis=0)
        unseen = [
            (item, best_neighbours[item])
            for item in np.flatnonzero(1 - viewed[user])
            if scores[:, item].max() > 1
        ]
        top_items = sorted(
            (-scores[neighbour, item], -counts[neighbour, item], item, neighbour)
            for item, neighbour in unseen
        )[:10]
        expected += [
            (user, rank, item, neighbour, -neg_score, -neg_count)
            for rank, (neg_score, neg_count, item, neighbour) in enumerate(top_items, 1)
        ]
    suggestions_df = suggestions.unseen_from_neighbours(
        history_df, 10, PartitionLimits(lane_rows=users * each // listings // 2)
    )
    assert_rows_equal(suggestions_df.filter("user_id % 50 = 0"), expected)


def test_approximate_user_neighbours(spark, data):
    exact_scores = Counter(
        {(user, neighbour): score for user, neighbour, score in data.rows("user_pairs")}
    )
    assert (
        _recall(
            plans.find_approximate_user_neighbours(spark, data.folder).collect(),
            exact_scores,
        )
        >= 0.9
    )


def test_size_estimates(spark, data):
    history_by_feed = defaultdict(list)
    pair_counts = Counter(feed for feed, *_ in data.rows("feed_pairs"))
    for feed, user, item, _ in data.rows("clean_history"):
        history_by_feed[feed].append((user, item))
    estimates = {
        feed: sizes
        for feed, *sizes in plans.estimate_feed_sizes(spark, data.folder).collect()
    }
    assert set(estimates) == set(history_by_feed)
    for feed, interactions in history_by_feed.items():
        users, items = map(set, zip(*interactions))
        assert estimates[feed][0] == len(interactions)
        assert estimates[feed][1:] == pytest.approx(
            [len(users), len(items), len(set(interactions)), pair_counts[feed]],
            rel=0.05,
            abs=2,
        )


def test_size_estimate_with_two_overlapping_crawlers(spark):
    history_df = spark.range(40_000).selectExpr(
        "'f' AS feed", "id DIV 20000 AS user_id", "id - id DIV 20000 * 10000 AS item_id"
    )
    expected_pair_count = 2 * 20_000 * 19_999 - 10_000 * 9_999
    assert cooccurrence.estimate_cardinalities(
        history_df
    ).first().n_item_pairs == pytest.approx(expected_pair_count, rel=0.05)


def test_item_suggestions_plan_avoids_collect_list(spark, capsys):
    """Ties are broken by the byte order of the IDs, which differs from both numeric and UTF-16 order."""
    history_rows = [
        ("a", "1", 1),
        *(("b", item, 1) for item in ("1", "9", "10", "𝄞", "～")),
    ]
    suggestions_df = suggestions.unseen_from_items(
        make_df(spark, "user_id string, item_id string, cnt int", history_rows), 3
    )
    suggestions_df.explain()
    assert "collect_list" not in capsys.readouterr().out
    assert_rows_equal(
        suggestions_df, [("a", 1, "10", 1), ("a", 2, "9", 1), ("a", 3, "～", 1)]
    )


def test_two_popular_listings_do_not_cause_all_pairs_shuffle(spark):
    """Only users 0 and 1 share two listings. The user pairs of the ten regular listings would be 450,000 rows."""
    regular_rows = [(user, user // 300, 1) for user in range(3000)]
    popular_rows = [(10_000 + user, 100 + user % 2, 1) for user in range(2400)]
    history_df = make_df(
        spark,
        HISTORY_SCHEMA,
        [*regular_rows, *popular_rows, (0, 100, 1), (1, 100, 1), (1, 101, 4)],
    )
    with traffic(spark) as metrics:
        assert_rows_equal(
            suggestions.unseen_from_neighbours(history_df, 10), [(0, 1, 101, 1, 2, 4)]
        )
    assert metrics["shuffled_rows"] < 100_000
