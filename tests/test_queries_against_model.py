"""Tests that queries requiring token decryption match the line-by-line reference model."""

from collections import Counter, defaultdict

import pytest

from porchlight.plans import backtest, logs, profiles, streams
from porchlight.sources import keys
from tests.helpers import assert_rows_equal
from tests.model import EMPTY_ATTRIBUTES, Profiles, parse_search_uri


def line_users(world):
    return [
        (line.line_id, line.user) for line in world.lines if line.outcome != "short"
    ]


def valid_requests(world):
    return [(r.line_id, r.user, r.city, r.uri, r.day) for r in world.requests]


def line_outcomes(world):
    users_by_outcome = defaultdict(list)
    for line in world.lines:
        users_by_outcome[line.log_day, line.outcome].append(line.user)
    return [
        (*key, len(users), len(set(users) - {""}))
        for key, users in users_by_outcome.items()
    ]


def searches(world):
    return [
        (r.line_id, r.user, *values)
        for r in world.requests
        if (values := parse_search_uri(r.uri))
    ]


def views(world):
    articles = ((r, world.article_of(r.uri)) for r in world.requests)
    return [
        (r.line_id, r.user, r.day, article, *world.articles[article])
        for r, article in articles
        if article is not None
    ]


def exported_history(world):
    counts = Counter()
    for _, user, _, _, listing, is_marketing in views(world):
        if listing is not None and is_marketing == 0:
            counts["listing", user, str(listing)] += 1
        if (
            community := world.tags.get((listing, is_marketing), EMPTY_ATTRIBUTES)[3]
        ) not in ("", "0"):
            counts["community", user, community] += 1
    return [(*key, n) for key, n in counts.items()]


def after_searches(world):
    state = world.stored()
    for request in world.requests:
        state.search(request)
    return state.rows()


def after_views(world):
    state = world.stored()
    for request in world.requests:
        state.view(world, request)
    return state.rows()


def rebuilt_profile(world):
    state = Profiles()
    for request in world.requests:
        state.search(request)
        state.view(world, request)
    listing_sets = world.likes | world.daily
    for user, source, listing in {
        (*key[:2], item) for key, items in listing_sets.items() for item in items
    }:
        state.act_on_listing(world, user, source, listing)
    return state.rows()


def serve_requests(world):
    return world.stored().serve(world, world.requests)


EXPECTED = {
    logs.line_users: line_users,
    logs.valid_requests: valid_requests,
    logs.line_outcomes: line_outcomes,
    logs.searches: searches,
    logs.views: views,
    logs.exported_history: exported_history,
    profiles.after_searches: after_searches,
    profiles.after_views: after_views,
    profiles.rebuilt_profile: rebuilt_profile,
    profiles.replayed_profile: lambda world: world.stored().replay(world).rows(),
    streams.streamed_profile: lambda world: serve_requests(world).rows(),
    streams.opened_gates: lambda world: serve_requests(world).opened_gates(),
    streams.changed_users: lambda world: serve_requests(world).changed_users(),
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_reference_model(data, query, result):
    assert_rows_equal(result.to_pylist(), EXPECTED[query](data.world))


@pytest.mark.usefixtures("all_tables_large")
def test_stream_matches_reference_model_without_broadcast_joins(
    spark, odd, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_LISTED_KEYS", 0)
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 0)
    assert_rows_equal(
        streams.streamed_profile(spark, odd.folder), serve_requests(odd.world).rows()
    )


def test_backtest_counts_hits_among_new_views(spark, data):
    past_views = {
        (user, item, 0)
        for feed, user, item, _ in data.rows("clean_history")
        if feed == "listing"
    }
    targets = {
        (row[1], str(row[4]), row[5]) for row in views(data.world) if row[4] is not None
    } - past_views
    target_counts = Counter(user for user, _, _ in targets)
    suggestions_by_method = {
        "item": [(*row[:3], 0) for row in data.rows("item_suggestions")],
        "user": [(*row[:3], 0) for row in data.rows("unseen_suggestions")],
        "need": data.rows("fitting_listings"),
    }
    expected, num_users = [], len(target_counts)
    for method, rows in suggestions_by_method.items():
        for k in range(1, 11):
            top_k = [
                (user, str(item), is_marketing)
                for user, rank, item, is_marketing in rows
                if rank <= k and user in target_counts
            ]
            hits = Counter(row[0] for row in top_k if row in targets)
            counts = num_users, len({row[0] for row in top_k}), len(top_k), hits.total()
            recall = (
                sum(num_hits / target_counts[user] for user, num_hits in hits.items())
                / num_users
            )
            expected.append(
                (
                    method,
                    k,
                    *counts,
                    len(hits) / num_users,
                    hits.total() / k / num_users,
                    recall,
                )
            )
    assert_rows_equal(
        backtest.evaluate_suggestion_hit_rates(spark, data.folder), expected
    )
