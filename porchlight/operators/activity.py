"""Compute the activity triggered by an ordered sequence of requests and apply it to profiles.

Each request triggers, in order: its search; its view; the user's new likes, on their first request; a changed demand,
on their first request in that city; and new visits and links, on their first request of a day. None of these depends
on a score, so all are computed together with joins, and only their order is recorded, as a ``step``:
the struct ``(night, line_id, city_id)`` of the triggering request.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.operators import access_log, demands, ledger, listings, scoring, seen
from porchlight.operators.frames import lookup_join, prefilter_by_keys, union_all
from porchlight.operators.ledger import ORDER_COLUMNS
from porchlight.rules import DECAY_RATES, POINTS, Points, Rates
from porchlight.session import run_concurrently
from porchlight.sources.keys import MAX_LISTED_KEYS, Keys
from porchlight.sources.scratch import materialize
from porchlight.sources.tables import Tables

_STEP_EXPR = "struct(night, line_id, city_id) AS step"
_FIRST_STEP_EXPR = "min(step) AS step"


@dataclass(frozen=True)
class ScoringState:
    """State from earlier scoring: seen sets, the demand per user and city, and processed days per user and source."""

    seen: DataFrame
    demands: DataFrame
    gates: DataFrame


@dataclass(frozen=True)
class TriggeredActivity:
    """Activity triggered by requests. All DataFrames have a string ``user_id``, and all but ``replayed`` a ``step``."""

    audience: Keys
    searches: DataFrame
    views: DataFrame
    like_changes: DataFrame
    demands: DataFrame
    gates: DataFrame
    replayed: DataFrame

    @property
    def new_items(self) -> DataFrame:
        """The likes, visits and links that earn points."""
        return (
            self.like_changes.filter("NOT deleted")
            .drop("deleted")
            .unionByName(seen.get_replay_additions(self.replayed))
        )

    @property
    def seen_changes(self) -> DataFrame:
        """The inserts and deletes to apply to the stored seen sets."""
        return self.like_changes.drop("step").unionByName(
            seen.get_replay_changes(self.replayed)
        )


def get_listing_tags(tables: Tables, listing_ids: DataFrame | None = None) -> DataFrame:
    """Return the tags of all listings in the input tables, or at least of each ``inventory_id`` in ``listing_ids``."""
    inventory = tables["inventory"]
    house = tables["house"]
    marketing = tables["marketing_inventory"]
    if listing_ids is not None:
        ids = listing_ids.selectExpr("inventory_id AS id")
        inventory = prefilter_by_keys(inventory, ids)
        marketing = prefilter_by_keys(marketing, ids)
        house = prefilter_by_keys(house, inventory.selectExpr("house_id AS id"))
    return listings.tags(inventory, house, tables["community"], marketing)


def opened_gates(
    requests: DataFrame, processed_days: DataFrame, order_column: str
) -> DataFrame:
    """Return the requests' minimum ``order_column`` for each user, source and day not in ``processed_days``."""
    first_requests = (
        requests.filter("event_day IS NOT NULL")
        .groupBy("user_id", "event_day")
        .agg(F.min(order_column).alias(order_column))
    )
    per_source = first_requests.selectExpr(
        "user_id",
        f"explode(array{seen.SNAPSHOT_SOURCES}) AS source",
        "event_day",
        order_column,
    )
    return per_source.join(processed_days, [*seen.SET_KEY, "event_day"], "left_anti")


def compute_triggered_activity(
    requests: DataFrame, tables: Tables, load_state: Callable[[Keys], ScoringState]
) -> TriggeredActivity:
    """Compute the activity triggered by valid requests, ordered by ``night``, if present, and then by ``line_id``.

    ``load_state`` is called with the requests' user keys, once they are known, and returns their scoring state.
    """
    if "night" not in requests.columns:
        requests = requests.withColumn("night", F.lit(0))
    requests = materialize(access_log.with_intent(requests).drop("log_day"))
    first_requests = requests.groupBy("user_id", "city_id", "event_day", "night").agg(
        F.expr("min(line_id) AS line_id")
    )
    first_requests = materialize(
        first_requests.selectExpr("user_id", "city_id", "event_day", _STEP_EXPR)
    )
    date_stats_exprs = (
        "count(DISTINCT event_day)",
        "string(min(event_day))",
        "string(max(event_day))",
    )
    row_count, day_count, *date_bounds = first_requests.selectExpr(
        "count(*)", *date_stats_exprs
    ).first()
    user_keys = _build_user_keys(first_requests.select("user_id"), row_count)

    def filter_to_users(df: DataFrame) -> DataFrame:
        return user_keys.narrow(df, "user_id").withColumn(
            "user_id", F.expr("string(user_id)")
        )

    def in_date_range(column: str, offset_days: int) -> Column:
        """Return a predicate with literal date bounds, which enables partition pruning."""
        return F.col(column).between(
            *(F.date_add(F.lit(day).cast("date"), offset_days) for day in date_bounds)
        )

    state = load_state(user_keys)

    def compute_like_changes() -> DataFrame:
        likes = filter_to_users(tables["member_likes"])
        liked_listings = seen.liked_listings(
            likes, prefilter_by_keys(tables["article"], likes.selectExpr("a_id AS id"))
        )
        return materialize(
            _get_like_changes(first_requests, liked_listings, state.seen)
        )

    def compute_changed_demands() -> DataFrame:
        forms = demands.changed(
            demands.get_first_form_per_city(filter_to_users(tables["member_demand"])),
            state.demands,
        )
        return materialize(_get_triggered_demands(first_requests, forms))

    def replay_new_days() -> tuple[DataFrame, DataFrame]:
        new_days = materialize(
            opened_gates(
                first_requests,
                state.gates.filter(in_date_range("event_day", 0)),
                "step",
            )
        )
        snapshots = filter_to_users(
            tables["user_daily"].filter(in_date_range("p_dt", -1))
        )
        return new_days, materialize(
            _replay_snapshots(new_days, snapshots, state.seen, day_count)
        )

    def compute_views() -> DataFrame:
        articles = prefilter_by_keys(
            tables["article"], requests.selectExpr("article_id AS id")
        )
        listing_views = lookup_join(
            requests, listings.article_listings(articles), ["article_id"]
        )
        return materialize(
            listing_views.selectExpr(
                "user_id", "'view' AS action", *listings.LISTING_KEY, _STEP_EXPR
            )
        )

    branches = (
        compute_like_changes,
        compute_changed_demands,
        replay_new_days,
        compute_views,
    )
    like_changes, changed_demands, (gates, replayed), views = run_concurrently(
        first_requests.sparkSession, *branches
    )
    return TriggeredActivity(
        audience=user_keys,
        searches=requests.filter("search IS NOT NULL").selectExpr(
            "user_id", "search.*", _STEP_EXPR
        ),
        views=views,
        like_changes=like_changes,
        demands=changed_demands,
        gates=gates,
        replayed=replayed,
    )


def _build_user_keys(users: DataFrame, row_count: int) -> Keys:
    """Build keys from user rows. Large batches are deduplicated first, since they are broadcast for every lookup."""
    if row_count > MAX_LISTED_KEYS:
        users = materialize(users.distinct())
        row_count = users.count()
    return Keys(users, row_count)


def _get_like_changes(
    first_requests: DataFrame, liked_listings: DataFrame, stored_sets: DataFrame
) -> DataFrame:
    changes = seen.compute_set_changes(
        stored_sets.filter(f"source IN {seen.LIKE_SOURCES}"),
        seen.build_like_sets(liked_listings),
    )
    return lookup_join(
        changes,
        first_requests.groupBy("user_id").agg(F.expr(_FIRST_STEP_EXPR)),
        ["user_id"],
    )


def _get_triggered_demands(first_requests: DataFrame, forms: DataFrame) -> DataFrame:
    first_per_city = first_requests.groupBy("user_id", F.expr("city_id AS city")).agg(
        F.expr(_FIRST_STEP_EXPR)
    )
    epoch_expr = "row_number() OVER (PARTITION BY user_id ORDER BY step) AS epoch"
    return first_per_city.join(forms, ["user_id", "city"]).selectExpr(
        "*", "step.night", epoch_expr
    )


def _replay_snapshots(
    new_days: DataFrame, snapshots: DataFrame, stored_sets: DataFrame, day_count: int
) -> DataFrame:
    snapshot_keys = new_days.selectExpr(
        *seen.SET_KEY, "date_sub(event_day, 1) AS p_dt", "step"
    )
    steps = snapshot_keys.join(
        seen.build_daily_lists(snapshots), [*seen.SET_KEY, "p_dt"]
    )
    return seen.replay(
        stored_sets.filter(f"source IN {seen.SNAPSHOT_SOURCES}"), steps, day_count
    )


def get_triggering_requests(activity: TriggeredActivity) -> DataFrame:
    """Return ``(user_id, city_id, line_id)`` of the request that triggered each event."""
    event_dfs = (
        activity.searches,
        activity.views,
        activity.new_items,
        activity.demands,
    )
    return union_all(
        *(df.select("user_id", "step.city_id", "step.line_id") for df in event_dfs)
    )


def changed_users(activity: TriggeredActivity) -> DataFrame:
    """Return the count and the first and last line id of triggering requests, per user and request city."""
    triggering_requests = get_triggering_requests(activity).distinct()
    return triggering_requests.groupBy("user_id", "city_id").agg(
        F.expr("count(*) AS n_requests"),
        F.expr("min(line_id) AS first_line_id"),
        F.expr("max(line_id) AS last_line_id"),
    )


def applied_to(
    profile: DataFrame,
    activity: TriggeredActivity,
    tables: Tables,
    points: Points = POINTS,
    nights: int = 0,
    rates: Rates = DECAY_RATES,
) -> DataFrame:
    """Return the profile rows updated or created by the activity and by any ``nights`` of decay during and after it.

    When ``nights`` is 0, ``profile`` only needs to contain the rows of the users in ``activity.audience``.
    """
    # A user has at most one reset per city.
    resets = activity.demands.groupBy("user_id").agg(
        F.expr("collect_list(step) AS resets")
    )

    def with_order_columns(events: DataFrame, follows_reset_expr: str) -> DataFrame:
        prior_resets_expr = f"filter(resets, reset -> reset < step OR reset = step AND {follows_reset_expr})"
        order_exprs = (
            "step.night",
            f"if(resets IS NULL, 0, size({prior_resets_expr})) AS epoch",
        )
        return lookup_join(events, resets, ["user_id"], "left").selectExpr(
            *events.columns, *order_exprs
        )

    def compute_action_gains() -> list[DataFrame]:
        listing_events = activity.views.unionByName(
            seen.to_events(activity.new_items, "step")
        )
        tags = get_listing_tags(tables, listing_events)
        actions = union_all(
            scoring.build_search_actions(
                with_order_columns(activity.searches, "false"), ORDER_COLUMNS
            ),
            scoring.build_listing_actions(
                with_order_columns(
                    listing_events, f"action IN {seen.SNAPSHOT_SOURCES}"
                ),
                tags,
                ORDER_COLUMNS,
            ),
        )
        return [scoring.compute_gains(materialize(actions), points, ORDER_COLUMNS)]

    def compute_demand_gains() -> list[DataFrame]:
        if activity.demands.isEmpty():
            return []
        return [
            materialize(
                demands.compute_full_gains(
                    activity.demands, tables["community"], points, ORDER_COLUMNS
                )
            )
        ]

    gains = union_all(
        *chain(
            *run_concurrently(
                profile.sparkSession, compute_action_gains, compute_demand_gains
            )
        )
    )
    return ledger.apply_gains_and_resets(
        profile,
        gains,
        activity.demands.selectExpr("user_id", "city", *ORDER_COLUMNS),
        nights,
        rates,
    )
