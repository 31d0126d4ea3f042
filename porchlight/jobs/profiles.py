"""Batch jobs that update a profile store.

Each job atomically commits its scores, the state that tracks what it scored and, if publishing is enabled, the JSON
cells, so an interrupted job cannot leave them inconsistent.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.functions.text import lookup
from porchlight.functions.tokens import TokenCipher
from porchlight.jobs import cells
from porchlight.jobs.cells import DECAYED_THROUGH, PUBLISHES_CELLS
from porchlight.jobs.layout import (
    CELLS,
    CITY_DEMANDS,
    GATES,
    LAST_DEMANDS,
    SCORES,
    SEEN,
)
from porchlight.jobs.nights import between_nights
from porchlight.jobs.publishing import CELL_MAPPINGS, publish
from porchlight.jobs.scored_lines import SEARCHES, VIEWS, Lines
from porchlight.operators import (
    access_log,
    activity,
    demands,
    ledger,
    listings,
    profile_cells,
    scoring,
    seen,
)
from porchlight.operators.activity import (
    TriggeredActivity,
    ScoringState,
    get_listing_tags,
)
from porchlight.operators.frames import lookup_join, union_all
from porchlight.rules import DECAY_RATES, POINTS, Points, Rates
from porchlight.session import run_concurrently
from porchlight.sources.keys import Keys
from porchlight.sources.scratch import materialize
from porchlight.sources.store import Snapshot, Store, Table, Transaction
from porchlight.sources.tables import Tables

DAYS_PER_COMMIT = 31
ALL_PARTS = tuple(CELL_MAPPINGS)

_REPLAYED_THROUGH = "replayed_through"


@contextmanager
def _profile_transaction(store: Store) -> Iterator[Transaction]:
    """Complete any pending decay, then yield a transaction over all users whose changes are published as cells."""
    with between_nights(store) as txn:
        yield txn
        publish(txn)


def import_cells(
    cells_df: DataFrame, store: Store, parts: Sequence[Table] = ALL_PARTS
) -> None:
    """Load a profile store's tables, or only those in ``parts``, from the latest JSON cells."""
    with _profile_transaction(store) as txn:
        _import_tables(txn, cells_df, parts)


def _import_tables(
    work: Transaction, cells_df: DataFrame, parts: Sequence[Table]
) -> None:
    def import_table(table: Table) -> None:
        work.replace(table, CELL_MAPPINGS[table].read(cells_df))

    run_concurrently(work.spark, *(partial(import_table, table) for table in parts))


def _tables_to_cells(snapshot: Snapshot, parts: Sequence[Table]) -> DataFrame:
    return union_all(
        *(CELL_MAPPINGS[table].write(snapshot.read(table)) for table in parts)
    )


def export_cells(
    store: Store, target: Store, parts: Sequence[Table] = ALL_PARTS
) -> None:
    """Serialise the tables in ``parts`` to JSON cells and upsert them into ``target``, which may be ``store``."""
    cells.upsert_cells(_tables_to_cells(store.snapshot(), parts), target)


def enable_publishing(store: Store) -> None:
    """Configure a store to maintain both the typed tables and the JSON cells that the app reads.

    Whichever representation is missing is derived from the other. Every later job updates both in a single commit.
    """
    with store.transaction() as txn:
        if PUBLISHES_CELLS not in txn.marks:
            _import_tables(
                txn,
                txn.read(CELLS),
                [table for table in ALL_PARTS if not txn.holds(table)],
            )
            if existing_tables := [table for table in ALL_PARTS if txn.holds(table)]:
                txn.upsert(
                    CELLS,
                    cells.with_write_timestamp(_tables_to_cells(txn, existing_tables)),
                )
            txn.marks[PUBLISHES_CELLS] = 1


def _add(work: Transaction, gains: DataFrame) -> None:
    work.upsert(SCORES, scoring.apply_gains(work.read(SCORES), gains))


def score_searches(
    tables: Tables, cipher: TokenCipher, store: Store, points: Points = POINTS
) -> None:
    """Add points for each unscored search to the user's needs and tag scores."""
    with _profile_transaction(store) as txn:
        lines = Lines.of(tables["access_log"], [SEARCHES]).unscored(txn)
        searches_df = access_log.searches(
            lines.requests(cipher, access_log.is_list_search())
        )
        gains_df = scoring.compute_gains(
            scoring.build_search_actions(searches_df), points
        )
        run_concurrently(
            store.spark, partial(_add, txn, gains_df), partial(lines.record, txn)
        )


def score_views(
    tables: Tables, cipher: TokenCipher, store: Store, points: Points = POINTS
) -> None:
    """Add points for each unscored detail-page view to the user's needs and tag scores."""
    articles_df = listings.article_listings(tables["article"])
    with _profile_transaction(store) as txn:
        lines = Lines.of(tables["access_log"], [VIEWS]).unscored(txn)
        views_df = access_log.views(
            lines.requests(cipher, access_log.is_detail_view()), articles_df
        )
        actions_df = scoring.build_listing_actions(
            views_df.withColumn("action", F.lit("view")), get_listing_tags(tables)
        )
        run_concurrently(
            store.spark,
            partial(_add, txn, scoring.compute_gains(actions_df, points)),
            partial(lines.record, txn),
        )


def _merge_seen_sets(
    work: Transaction, current_df: DataFrame, sources: Sequence[str]
) -> DataFrame:
    stored_df = work.read(SEEN).filter(F.col("source").isin(*sources))
    return work.merge(SEEN, seen.compute_set_changes(stored_df, current_df))


def update_seen(current_df: DataFrame, store: Store) -> DataFrame:
    """Replace each stored seen set that has new members in ``current_df`` and return those members, without scoring."""
    with _profile_transaction(store) as txn:
        return _merge_seen_sets(
            txn, current_df, seen.LIKE_SOURCES + seen.SNAPSHOT_SOURCES
        )


def _score_new_listings(
    work: Transaction,
    current_df: DataFrame,
    sources: Sequence[str],
    tables: Tables,
    points: Points,
) -> None:
    events_df = seen.to_events(_merge_seen_sets(work, current_df, sources))
    _add(
        work,
        scoring.compute_gains(
            scoring.build_listing_actions(
                events_df, get_listing_tags(tables, events_df)
            ),
            points,
        ),
    )


def score_likes(tables: Tables, store: Store, points: Points = POINTS) -> None:
    """Score the own and marketing listings liked since the last run. Removing a like does not subtract points."""
    likes_df = seen.build_like_sets(
        seen.liked_listings(tables["member_likes"], tables["article"])
    )
    with _profile_transaction(store) as txn:
        _score_new_listings(txn, likes_df, seen.LIKE_SOURCES, tables, points)


def score_snapshot(
    tables: Tables, store: Store, source: str, today: date, points: Points = POINTS
) -> None:
    """Score new entries in yesterday's ``visit`` or ``link`` lists, and mark today as scored for their users."""
    yesterday = today - timedelta(days=1)
    snapshot_df = tables["user_daily"].filter(F.col("p_dt") == yesterday)
    user_days_df = snapshot_df.filter("user_id IS NOT NULL").select(
        F.expr("string(user_id)"), F.lit(source), F.lit(today)
    )
    user_days_df = user_days_df.toDF("user_id", "source", "event_day").distinct()
    with _profile_transaction(store) as txn:
        new_user_days_df = user_days_df.join(
            txn.read(GATES), user_days_df.columns, "left_anti"
        )
        run_concurrently(
            store.spark,
            lambda: _score_new_listings(
                txn,
                seen.get_sets_for_day(snapshot_df, yesterday, [source]),
                [source],
                tables,
                points,
            ),
            lambda: txn.append(
                GATES, new_user_days_df.withColumn("line_id", F.lit(None))
            ),
        )


def _get_changed_demands(scored_df: DataFrame, tables: Tables) -> DataFrame:
    return demands.changed(
        demands.get_first_form_per_city(tables["member_demand"]), scored_df
    )


def mark_demands_scored(tables: Tables, store: Store) -> None:
    """Mark every new or changed demand as scored without adding points.

    Stored entries that are not JSON objects are treated as missing.
    """
    with _profile_transaction(store) as txn:
        changed_df = _get_changed_demands(
            txn.read(CITY_DEMANDS).filter("entry IS NOT NULL"), tables
        )
        txn.upsert(CITY_DEMANDS, profile_cells.to_city_demands(changed_df))


def score_demands(tables: Tables, store: Store, points: Points = POINTS) -> None:
    """For each new or changed demand, reset the user's scores for that city and then score the demand.

    Each user's demands are applied in ``city_id`` order.
    """
    with _profile_transaction(store) as txn:
        changed_df = _get_changed_demands(txn.read(CITY_DEMANDS), tables)
        city_rank_expr = "row_number() OVER (PARTITION BY user_id ORDER BY city_id)"
        changed_df = materialize(
            changed_df.selectExpr("*", "0 AS night", f"{city_rank_expr} AS epoch")
        )
        resets_df = changed_df.selectExpr(
            "string(user_id) AS user_id", "city", *ledger.ORDER_COLUMNS
        )

        def rescore() -> None:
            gains_df = materialize(
                demands.compute_full_gains(
                    changed_df, tables["community"], points, ledger.ORDER_COLUMNS
                )
            )
            affected_scores_df = txn.read(SCORES, Keys(resets_df.select("user_id")))
            txn.upsert(
                SCORES,
                ledger.apply_gains_and_resets(affected_scores_df, gains_df, resets_df),
            )

        run_concurrently(
            store.spark,
            rescore,
            lambda: txn.upsert(CITY_DEMANDS, profile_cells.to_city_demands(changed_df)),
        )


def score_demand_differences(
    tables: Tables, store: Store, points: Points = POINTS
) -> None:
    """Score demands incrementally: one demand per user, no score reset, and points only for newly added values."""
    with _profile_transaction(store) as txn:
        previous_df = txn.read(LAST_DEMANDS)
        changed_df = materialize(
            demands.filter_changed_forms(
                demands.get_first_form_per_user(tables["member_demand"]), previous_df
            )
        )
        run_concurrently(
            store.spark,
            lambda: _add(
                txn, demands.compute_incremental_gains(changed_df, previous_df, points)
            ),
            lambda: txn.upsert(LAST_DEMANDS, demands.to_stored_forms(changed_df)),
        )


def backfill(
    tables: Tables, cipher: TokenCipher, store: Store, points: Points = POINTS
) -> None:
    """Recompute all scores from the full history of searches, views, likes, visits and links.

    The same commit marks those lines and listings as scored, so the other jobs and the stream do not double-count them.
    """
    with _profile_transaction(store) as txn:
        lines = Lines.of(tables["access_log"])
        requests_df = lines.requests(
            cipher, access_log.is_list_search() | access_log.is_detail_view()
        )
        likes_df = seen.build_like_sets(
            seen.liked_listings(tables["member_likes"], tables["article"])
        )
        snapshot_items_df = seen.get_all_snapshot_items(
            tables["user_daily"]
        ).withColumn("user_id", F.expr("string(user_id)"))
        requests_df, seen_df, _ = run_concurrently(
            store.spark,
            partial(
                materialize,
                access_log.with_intent(requests_df).select(
                    "user_id", "search", "article_id"
                ),
            ),
            partial(txn.replace, SEEN, union_all(likes_df, snapshot_items_df)),
            partial(lines.record, txn, alone=True),
        )
        views_df = lookup_join(
            requests_df, listings.article_listings(tables["article"]), ["article_id"]
        )
        listing_events_df = union_all(
            views_df.selectExpr("user_id", "'view' AS action", *listings.LISTING_KEY),
            seen.to_events(seen_df),
        )
        actions_df = union_all(
            scoring.build_search_actions(
                requests_df.filter("search IS NOT NULL").select("user_id", "search.*")
            ),
            scoring.build_listing_actions(listing_events_df, get_listing_tags(tables)),
        )
        txn.replace(SCORES, scoring.total(scoring.compute_gains(actions_df, points)))


def extract_activity(
    lines: Lines, tables: Tables, cipher: TokenCipher, snapshot: Snapshot
) -> TriggeredActivity:
    """Return the activity triggered by ``lines``, given the scoring state in ``snapshot``."""

    def load_state(user_keys: Keys) -> ScoringState:
        return ScoringState(
            *(snapshot.read(table, user_keys) for table in (SEEN, CITY_DEMANDS, GATES))
        )

    return activity.compute_triggered_activity(
        lines.requests(cipher), tables, load_state
    )


def remember(
    work: Transaction,
    happened: TriggeredActivity,
    *other_writes: Callable[[], object],
    then: Callable[[Table], None] = lambda _: None,
) -> None:
    """Persist an activity's seen sets, demands and gates concurrently with ``other_writes``, skipping empty ones.

    The ``then`` callback is invoked with each of those three tables as soon as it has been written.
    """

    def write_seen() -> None:
        if not (changes_df := happened.seen_changes).isEmpty():
            work.merge(SEEN, changes_df)
            then(SEEN)

    def write_demands() -> None:
        if not happened.demands.isEmpty():
            work.upsert(CITY_DEMANDS, profile_cells.to_city_demands(happened.demands))
            then(CITY_DEMANDS)

    def write_gates() -> None:
        if not happened.gates.isEmpty():
            work.append(
                GATES, happened.gates.withColumn("line_id", F.col("step.line_id"))
            )
            then(GATES)

    run_concurrently(work.spark, *other_writes, write_seen, write_demands, write_gates)


def replay_log(
    tables: Tables,
    cipher: TokenCipher,
    store: Store,
    points: Points = POINTS,
    rates: Rates = DECAY_RATES,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> None:
    """Replay the access log in date order, decaying scores after each day as the live service would.

    Days are batched, with one query plan and one commit per batch. A restart resumes after the last committed day, and
    lines already scored by other jobs are skipped.
    """
    log_df = tables["access_log"]
    watermark = store.snapshot().marks.get(_REPLAYED_THROUGH, "")
    pending_days = sorted(
        day
        for (day,) in log_df.select("log_day").distinct().collect()
        if day.isoformat() > watermark
    )
    for days in batched(pending_days, days_per_commit):
        night_index_col = lookup(
            "log_day", {day: index for index, day in enumerate(days)}
        )
        batch_df = log_df.filter(
            F.col("log_day").between(days[0], days[-1])
        ).withColumn("night", night_index_col)
        with _profile_transaction(store) as txn:
            lines = Lines.of(batch_df).unscored(txn)
            batch_activity = extract_activity(lines, tables, cipher, txn)
            compute_scores = partial(
                activity.applied_to,
                txn.read(SCORES),
                batch_activity,
                tables,
                points,
                len(days),
                rates,
            )
            remember(
                txn,
                batch_activity,
                lambda: txn.replace(SCORES, compute_scores()),
                partial(lines.record, txn),
            )
            txn.marks[_REPLAYED_THROUGH] = last_day = days[-1].isoformat()
            txn.marks[DECAYED_THROUGH] = max(
                last_day, txn.marks.get(DECAYED_THROUGH, "")
            )
