"""Change detection for liked, visited and linked listings since they were last scored.

A *set* is the ``(user_id, source, inventory_id)`` rows of one user and source. A stored set is replaced only when
the current set contains a new id. A listing that is removed and re-added is therefore scored again only if another
listing was added while it was absent.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.functions.text import id_set
from porchlight.operators.frames import lookup_join, union_all
from porchlight.rules import (
    LIST_SEPARATORS,
    MARKETING_RESOURCE,
    OWN_RESOURCE,
    SNAPSHOT_COLUMNS,
)
from porchlight.sources.scratch import materialize

SET_KEY = ["user_id", "source"]
SEEN_KEY = [*SET_KEY, "inventory_id"]
LIKE_SOURCES = ("like", "marketing_like")
SNAPSHOT_SOURCES = tuple(SNAPSHOT_COLUMNS)
# Maximum number of a set's daily lists that a replay collects into a single row.
STEPS_PER_CHUNK = 32

_ACTIVE = 1


def liked_listings(likes: DataFrame, articles: DataFrame) -> DataFrame:
    """Return distinct active likes, direct or through an article, as ``(user_id, inventory_id, is_marketing)``."""
    active = likes.filter(f"status = {_ACTIVE} AND user_id IS NOT NULL")
    direct_likes = active.filter("coalesce(a_id, 0) = 0").selectExpr(
        "user_id", "inventory_id", "0 AS is_marketing"
    )
    article_listings = articles.filter(
        f"resource IN ({OWN_RESOURCE}, {MARKETING_RESOURCE})"
    ).selectExpr(
        "id AS a_id",
        "inventory_id",
        f"int(resource = {MARKETING_RESOURCE}) AS is_marketing",
    )
    article_likes = (
        active.filter("a_id != 0")
        .select("user_id", "a_id")
        .distinct()
        .join(article_listings.distinct(), "a_id")
    )
    return (
        direct_likes.unionByName(article_likes.drop("a_id"))
        .filter("inventory_id IS NOT NULL")
        .distinct()
    )


def build_like_sets(likes: DataFrame) -> DataFrame:
    """Convert liked listings to set rows with source ``like`` or ``marketing_like``."""
    source_expr = "if(is_marketing = 1, 'marketing_like', 'like') AS source"
    return likes.selectExpr("string(user_id) AS user_id", source_expr, "inventory_id")


def to_events(items: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert set rows to ``(user_id, action, inventory_id, is_marketing)`` events for scoring."""
    action_expr = "if(source = 'marketing_like', 'like', source) AS action"
    is_marketing_expr = "int(source = 'marketing_like') AS is_marketing"
    return items.selectExpr(
        "string(user_id) AS user_id",
        action_expr,
        "inventory_id",
        is_marketing_expr,
        *extra_cols,
    )


def build_daily_lists(
    snapshots: DataFrame, sources: Sequence[str] = SNAPSHOT_SOURCES
) -> DataFrame:
    """Build one ``ids`` array per user, source and day. Conflicting rows resolve to the maximum string value."""
    raw_lists = snapshots.filter("user_id IS NOT NULL").groupBy("user_id", "p_dt")
    raw_lists = raw_lists.agg(
        *(F.expr(f"max({SNAPSHOT_COLUMNS[source]}) AS {source}") for source in sources)
    )
    daily_lists = raw_lists.unpivot(
        ["user_id", "p_dt"], list(sources), "source", "ids"
    ).filter("ids != ''")
    return daily_lists.withColumn("ids", id_set("ids", LIST_SEPARATORS["visit"]))


def get_sets_for_day(
    snapshots: DataFrame, day: date, sources: Sequence[str] = SNAPSHOT_SOURCES
) -> DataFrame:
    """Return the sets in one day's snapshot. Partition pruning applies if the table is partitioned by ``p_dt``."""
    daily_lists = build_daily_lists(snapshots.filter(F.col("p_dt") == day), sources)
    return daily_lists.selectExpr(*SET_KEY, "explode(ids) AS inventory_id")


def get_all_snapshot_items(snapshots: DataFrame) -> DataFrame:
    """Return the distinct listings in each user's visit and link sets across all days."""
    return (
        build_daily_lists(snapshots)
        .selectExpr(*SET_KEY, "explode(ids) AS inventory_id")
        .distinct()
    )


def compute_set_changes(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return the ids added to each set and, for sets with additions only, the removed ids with ``deleted`` true.

    Sets are compared row by row, so a set does not have to fit in a single task.
    """
    combined = stored.selectExpr(*SEEN_KEY, "true AS is_stored").union(
        current.selectExpr("string(user_id)", "source", "inventory_id", "false")
    )
    compared = combined.groupBy(*SEEN_KEY).agg(
        F.expr("every(is_stored) AS deleted"), F.expr("any(is_stored) AS known")
    )
    changes = compared.filter("deleted OR NOT known").drop("known")
    sets_with_additions = changes.filter("NOT deleted").selectExpr(*SET_KEY).distinct()
    return lookup_join(changes, sets_with_additions, SET_KEY, "left_semi")


def replay(
    stored: DataFrame,
    steps: DataFrame,
    max_steps: int | None = None,
    steps_per_leg: int = STEPS_PER_CHUNK,
) -> DataFrame:
    """Apply ``(user_id, source, step, ids)`` rows to each stored set in ``step`` order.

    A step is one day's list. Steps are processed in chunks of at most ``steps_per_leg``, each starting from the
    previous chunk's final state. ``max_steps`` is an optional upper bound on the steps per set, used to skip chunking
    when one chunk is enough.

    Returns one row per set and chunk. ``finds`` is an array of ``(step, ids)`` with the new ids at each step.
    ``added`` and ``dropped`` hold the net changes to the stored set and are populated only in the last chunk.
    """
    state = (
        stored.groupBy(*SET_KEY)
        .agg(F.expr("collect_list(inventory_id) AS start"))
        .selectExpr("*", "start AS held")
    )
    if max_steps is not None and max_steps <= steps_per_leg:
        chunk_results = [_replay_chunk(state, steps.withColumn("is_last", F.lit(True)))]
    else:
        partition_clause = f"PARTITION BY {', '.join(SET_KEY)}"
        chunked = steps.selectExpr(
            "*",
            f"(row_number() OVER ({partition_clause} ORDER BY step) - 1) DIV {steps_per_leg} AS leg",
        )
        chunked = materialize(
            chunked.selectExpr(
                "*", f"leg = max(leg) OVER ({partition_clause}) AS is_last"
            )
        )
        chunk_results = []
        for chunk_index in range(
            chunked.selectExpr("coalesce(max(leg), 0) + 1").first()[0]
        ):
            chunk_results.append(
                materialize(
                    _replay_chunk(state, chunked.filter(f"leg = {chunk_index}"))
                )
            )
            state = chunk_results[-1].filter("NOT is_last").select(*state.columns)
    diff_template = "CAST(if(is_last, array_except({}, {}), array()) AS array<bigint>)"
    added_expr = diff_template.format("held", "start")
    dropped_expr = diff_template.format("start", "held")
    return union_all(*chunk_results).selectExpr(
        *SET_KEY, "finds", f"{added_expr} AS added", f"{dropped_expr} AS dropped"
    )


def _replay_chunk(state: DataFrame, steps: DataFrame) -> DataFrame:
    sorted_steps_col = F.expr("sort_array(collect_list(struct(step, ids))) AS steps")
    steps_by_set = steps.groupBy(*SET_KEY).agg(
        sorted_steps_col, F.expr("any(is_last) AS is_last")
    )
    new_ids_expr = "array_except(today.ids, state.held)"
    next_state_expr = f"struct(today.ids AS held, state.finds || array(struct(today.step AS step, {new_ids_expr} AS ids)) AS finds)"
    merge_lambda = (
        f"(state, today) -> if(size({new_ids_expr}) = 0, state, {next_state_expr})"
    )
    fold_expr = f"aggregate(steps, struct(coalesce(held, array()) AS held, slice(steps, 1, 0) AS finds), {merge_lambda})"
    passthrough_cols = *SET_KEY, "is_last", "coalesce(start, array()) AS start"
    return steps_by_set.join(state, SET_KEY, "left").selectExpr(
        *passthrough_cols, f"inline(array({fold_expr}))"
    )


def get_replay_additions(replayed: DataFrame) -> DataFrame:
    """Return one row per set, step and id added at that step."""
    return replayed.selectExpr(*SET_KEY, "inline(finds)").selectExpr(
        *SET_KEY, "step", "explode(ids) AS inventory_id"
    )


def get_replay_changes(replayed: DataFrame) -> DataFrame:
    """Return a replay's net changes to the stored sets, with the same schema as :func:`compute_set_changes`."""
    changes = replayed.selectExpr(
        *SET_KEY, "stack(2, added, false, dropped, true) AS (ids, deleted)"
    )
    return changes.selectExpr(*SET_KEY, "explode(ids) AS inventory_id", "deleted")
