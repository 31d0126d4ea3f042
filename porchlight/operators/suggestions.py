"""Item suggestions from user-based and item-based collaborative filtering.

``history`` is ``(user_id, item_id, cnt)``; it may contain duplicates, and a null count is treated as 0. The similarity
of two users is the number of items they share, and they are *close* neighbours when it is at least 2.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.operators import cooccurrence
from porchlight.operators.fanout import salted_join
from porchlight.operators.frames import (
    lookup_join,
    build_ordinal_mapping,
    top_k_per_group,
    union_all,
)
from porchlight.operators.history import HAS_IDS_CONDITION
from porchlight.operators.sparse import (
    PartitionLimits,
    Product,
    ScoringRule,
    aggregate_terms,
    get_top_class_targets,
    multiply,
)
from porchlight.sources.scratch import materialize

MIN_NEIGHBOUR_SIMILARITY = 2
# Unresolved users are retried with more neighbouring classes. The multiplier itself grows by this factor each round.
_EXPANSION_FACTOR = 4


def build_user_items(history: DataFrame) -> DataFrame:
    """Deduplicate the history by user and item, keeping the highest count, and materialize the result."""
    return materialize(
        history.groupBy("user_id", "item_id").agg(
            F.expr("max(coalesce(cnt, 0)) AS cnt")
        )
    )


def to_user_memberships(user_items: DataFrame) -> DataFrame:
    """Return memberships with items as baskets and users as members, for computing user similarity."""
    return user_items.selectExpr("item_id AS basket", "user_id AS member")


def _to_item_memberships(user_items: DataFrame) -> DataFrame:
    return user_items.selectExpr("user_id AS basket", "item_id AS member")


def own_rows(history: DataFrame, users: DataFrame) -> DataFrame:
    """Return the history of ``users``, a single-column DataFrame, as suggestions with neighbour 0 and similarity 0."""
    placeholder_neighbour = (
        f"CAST(0 AS {dict(history.dtypes)['user_id']}) AS neighbour_id"
    )
    user_history = lookup_join(history, users.toDF("user_id"), ["user_id"], "left_semi")
    return user_history.selectExpr(
        "user_id",
        placeholder_neighbour,
        "0L AS similarity",
        "item_id",
        "coalesce(cnt, 0) AS cnt",
    )


def generate_candidates(
    similarities: DataFrame,
    user_items: DataFrame,
    max_unseen: int | None = None,
    limits: PartitionLimits = PartitionLimits(),
) -> Product:
    """Return the items of each user's close neighbours, each attributed to the most similar neighbour who has it.

    ``similarities`` has ``(source, target, score)`` rows. If ``max_unseen`` is set, only that many unseen items are
    kept per user, ranked by similarity, then count, then item id.
    """
    neighbours = similarities.filter(f"score >= {MIN_NEIGHBOUR_SIMILARITY}").selectExpr(
        "source", "target AS via", "score AS weight"
    )
    if max_unseen:
        left = neighbours.unionByName(
            user_items.selectExpr("user_id AS source", "item_id AS skip"),
            allowMissingColumns=True,
        )
    else:
        left = neighbours.withColumn(
            "skip", F.lit(None).cast(user_items.schema["item_id"].dataType)
        )
    right = user_items.selectExpr("user_id AS via", "item_id AS target", "cnt AS value")
    return multiply(left, right, ScoringRule(strongest=True, top=max_unseen), limits)


def _get_frequent_values(user_items: DataFrame, column: str, rows: int) -> DataFrame:
    """Return the values of ``column`` that occur more than ``rows`` times."""
    return materialize(
        user_items.groupBy(column).count().filter(F.col("count") > rows).select(column)
    )


def _generate_all_candidates(
    user_items: DataFrame, max_unseen: int | None, limits: PartitionLimits
) -> DataFrame:
    """Return :func:`generate_candidates` rows for all users, avoiding a join explosion on popular items."""
    popular_items = _get_frequent_values(user_items, "item_id", limits.lane_rows)
    if popular_items.count() >= MIN_NEIGHBOUR_SIMILARITY and _popular_items_dominate(
        user_items, limits
    ):
        return _generate_candidates_by_class(
            user_items, popular_items, max_unseen, limits
        )
    neighbours = cooccurrence.find_neighbours(
        to_user_memberships(user_items), MIN_NEIGHBOUR_SIMILARITY, limits=limits
    ).materialized()
    candidates = generate_candidates(neighbours.rows(), user_items, max_unseen, limits)
    return candidates.ranked() if max_unseen else candidates.rows()


def _popular_items_dominate(user_items: DataFrame, limits: PartitionLimits) -> bool:
    """Check whether popular items would produce more pairs than the other items, whose pairs both strategies need.

    The matrix product does not expand each user's most popular item, so a few users with several popular items do not
    justify switching strategy.
    """
    item_counts = materialize(
        user_items.groupBy("item_id").agg(F.expr("double(count(*)) AS size"))
    )
    popular_user_items = lookup_join(
        user_items, item_counts.filter(f"size > {limits.lane_rows}"), ["item_id"]
    )
    terms_per_user = popular_user_items.groupBy("user_id").agg(
        F.expr("sum(size) - max(size) AS terms")
    )
    (popular_pair_count,) = terms_per_user.selectExpr("sum(terms)").first()
    (regular_pair_count,) = item_counts.selectExpr(
        f"sum(if(size > {limits.lane_rows}, 0, size * size))"
    ).first()
    return popular_pair_count > regular_pair_count


def _generate_candidates_by_class(
    user_items: DataFrame,
    popular_items: DataFrame,
    max_unseen: int | None,
    limits: PartitionLimits,
) -> DataFrame:
    """Merge candidates from user pairs that share a non-popular item with the candidates of each user's class.

    Users with the same popular items form an equivalence class. A user who shares no other item with them is equally
    similar to all of them, so those candidates are computed once per class.
    """
    popular_memberships = materialize(
        to_user_memberships(
            lookup_join(user_items, popular_items, ["item_id"], "left_semi")
        )
    )
    regular_memberships = materialize(
        to_user_memberships(
            lookup_join(user_items, popular_items, ["item_id"], "left_anti")
        )
    )
    user_pairs = materialize(
        cooccurrence.build_cooccurrence_matrix(regular_memberships)
        .filter("member < other")
        .withColumnRenamed("shared", "score")
    )
    neighbours = cooccurrence.add_shared_basket_counts(
        user_pairs,
        popular_memberships,
        cooccurrence.count_baskets_per_member(popular_memberships),
    ).filter(f"score >= {MIN_NEIGHBOUR_SIMILARITY}")
    neighbours = materialize(
        cooccurrence.symmetrize_pairs(neighbours).toDF("source", "target", "score")
    )
    direct_candidates = materialize(
        generate_candidates(neighbours, user_items, None, limits).rows()
    )

    classes = _Classes.of(popular_memberships)
    if max_unseen:
        return _top_k_by_threshold(
            user_items, direct_candidates, classes, max_unseen, limits
        )
    similar_classes = cooccurrence.find_top_k_with_ties(
        classes.sets,
        classes.sets,
        classes.sets.count() + 1,
        MIN_NEIGHBOUR_SIMILARITY,
        limits,
    )
    # Keep the top two neighbours per item, because the first may be a self-match.
    class_items = classes.stock(user_items, 2)
    terms = salted_join(
        materialize(similar_classes.toDF("class", "other", "score")),
        class_items,
        ["other"],
        limits.lane_rows,
    )
    class_candidates = materialize(
        top_k_per_group(terms, ["class", "target"], [F.desc("score"), "via"], 2).drop(
            "other", "rank"
        )
    )
    member_candidates = salted_join(
        classes.members, class_candidates, ["class"], limits.lane_rows
    ).filter("via != source")
    return aggregate_terms(
        union_all(direct_candidates, member_candidates.drop("class")),
        ScoringRule(strongest=True),
    )


class _Classes(NamedTuple):
    """Equivalence classes of users with the same popular items, each identified by its lowest user id.

    ``members`` has one ``(source, class)`` row per user, and ``sets`` has one ``(member, baskets)`` row per class.
    """

    members: DataFrame
    sets: DataFrame

    @classmethod
    def of(cls, popular_memberships: DataFrame) -> "_Classes":
        user_sets = popular_memberships.groupBy("member").agg(
            F.expr("sort_array(collect_list(basket)) AS baskets")
        )
        user_sets = materialize(
            user_sets.filter(f"size(baskets) >= {MIN_NEIGHBOUR_SIMILARITY}")
        )
        class_sets = materialize(
            user_sets.groupBy("baskets").agg(F.expr("min(member) AS member"))
        )
        members = lookup_join(
            user_sets.toDF("source", "baskets"),
            class_sets.toDF("baskets", "class"),
            ["baskets"],
        )
        return cls(materialize(members.drop("baskets")), class_sets)

    def stock(self, user_items: DataFrame, users_per_item: int) -> DataFrame:
        """Return the lowest user ids per class and item, with their counts, as ``(other, target, via, value)``."""
        member_items = lookup_join(
            user_items, self.members.toDF("user_id", "other"), ["user_id"]
        )
        representatives = top_k_per_group(
            member_items, ["other", "item_id"], ["user_id"], users_per_item
        )
        return materialize(
            representatives.selectExpr(
                "other", "item_id AS target", "user_id AS via", "cnt AS value"
            )
        )


def _top_k_by_threshold(
    user_items: DataFrame,
    direct_candidates: DataFrame,
    classes: _Classes,
    k: int,
    limits: PartitionLimits,
) -> DataFrame:
    """Find each user's top ``k`` unseen candidates, scanning classes by descending similarity with early termination.

    Each class starts with candidates from only its nearest classes, down to a similarity *threshold*. A user with
    ``k`` unseen candidates at or above it is resolved, because no remaining class can score as high. The other users
    are retried with more classes. A user needs only the top ``k`` candidates of their class, plus one for each item
    that they have already seen or that a direct neighbour may override.
    """
    rule = ScoringRule(strongest=True, top=k)
    class_items = classes.stock(user_items, 1)
    representatives = materialize(class_items.select("other", "via").distinct())
    seen_items = user_items.selectExpr("user_id AS source", "item_id AS target")
    depths = (
        seen_items.union(direct_candidates.select(*seen_items.columns))
        .groupBy("source")
        .agg(F.expr(f"{k} + count(*) AS depth"))
    )

    def select_top_unseen(*candidate_dfs: DataFrame) -> DataFrame:
        entries = aggregate_terms(union_all(*candidate_dfs), rule).join(
            seen_items, seen_items.columns, "left_anti"
        )
        return top_k_per_group(entries, ["source"], rule.order, k)

    results = [
        select_top_unseen(
            direct_candidates.join(classes.members, "source", "left_anti")
        )
    ]
    pending_users = materialize(classes.members.join(depths, "source"))
    num_nearest = k // 2 + 1
    multiplier = _EXPANSION_FACTOR
    while not pending_users.isEmpty():
        pending_classes = materialize(
            classes.sets.join(
                pending_users.selectExpr("class AS member").distinct(),
                "member",
                "left_semi",
            )
        )
        similar_classes = cooccurrence.find_top_k_with_ties(
            pending_classes, classes.sets, num_nearest, MIN_NEIGHBOUR_SIMILARITY, limits
        )
        similar_classes = materialize(similar_classes.toDF("source", "other", "weight"))
        links = materialize(
            salted_join(
                similar_classes, representatives, ["other"], limits.lane_rows
            ).drop("other")
        )
        links = links.withColumn(
            "skip", F.lit(None).cast(user_items.schema["item_id"].dataType)
        )
        class_candidates = multiply(
            links,
            class_items.select("via", "target", "value"),
            ScoringRule(strongest=True),
            limits,
        ).rows()
        class_candidates = materialize(
            class_candidates.withColumnRenamed("source", "class")
        )

        pending_direct = direct_candidates.join(pending_users, "source", "left_semi")
        candidate_pairs = get_top_class_targets(
            pending_users, class_candidates, rule
        ).union(pending_direct.select(*seen_items.columns))
        member_candidates = lookup_join(
            lookup_join(candidate_pairs, pending_users.drop("depth"), ["source"]),
            class_candidates,
            ["class", "target"],
        )
        ranked = materialize(
            select_top_unseen(pending_direct, member_candidates.drop("class"))
        )

        thresholds = similar_classes.groupBy(F.col("source").alias("class")).agg(
            F.count("*").alias("met"), F.min("weight").alias("cut")
        )
        users_to_check = lookup_join(
            pending_users,
            thresholds.filter(
                f"met >= {num_nearest} AND cut > {MIN_NEIGHBOUR_SIMILARITY}"
            ),
            ["class"],
        )
        kth_scores = users_to_check.join(
            ranked.filter(f"rank = {k}").select("source", "score"), "source", "left"
        )
        pending_users = materialize(
            kth_scores.filter("score IS NULL OR score < cut").select(
                *pending_users.columns
            )
        )
        results.append(ranked.join(pending_users, "source", "left_anti"))
        num_nearest = num_nearest * multiplier
        multiplier = multiplier * _EXPANSION_FACTOR
    return union_all(*results)


def suggest_from_neighbours(
    history: DataFrame, limits: PartitionLimits = PartitionLimits()
) -> DataFrame:
    """For each user with at least one neighbour, return their own history and all items of their close neighbours."""
    user_items = build_user_items(history)
    own_history = own_rows(
        history, cooccurrence.get_cooccurring_members(to_user_memberships(user_items))
    )
    candidates = _generate_all_candidates(user_items, None, limits)
    return own_history.union(
        candidates.selectExpr("source", "via", "score", "target", "value")
    )


def unseen_from_neighbours(
    history: DataFrame, k: int, limits: PartitionLimits = PartitionLimits()
) -> DataFrame:
    """Return each user's top ``k`` unseen items from close neighbours."""
    top_candidates = _generate_all_candidates(build_user_items(history), k, limits)
    return top_candidates.selectExpr(
        "source AS user_id",
        "rank",
        "target AS item_id",
        "via AS neighbour_id",
        "score AS similarity",
        "value AS cnt",
    )


def unseen_from_items(
    history: DataFrame, k: int, limits: PartitionLimits = PartitionLimits()
) -> DataFrame:
    """Return each user's top ``k`` unseen items by total co-occurrence with the items they viewed.

    Crawlers that viewed much of the catalogue would make the item matrix dense, so they are excluded from it. Instead,
    a crawler contributes one extra product term to each of its items: the number of items it shares with the user.

    An item's matrix row is replicated to the tiles of all its viewers, so it stays packed as one list and uses
    ordinals instead of ids.
    """
    user_items = build_user_items(history)
    item_ordinals = build_ordinal_mapping(user_items, "item_id")
    user_items = materialize(
        lookup_join(user_items, item_ordinals, ["item_id"]).selectExpr(
            "user_id", "ordinal AS item_id"
        )
    )
    crawlers = _get_frequent_values(user_items, "user_id", limits.lane_rows)
    has_crawlers = not crawlers.isEmpty()
    non_crawler_items = (
        materialize(lookup_join(user_items, crawlers, ["user_id"], "left_anti"))
        if has_crawlers
        else user_items
    )
    left = user_items.selectExpr(
        "user_id AS source", "item_id AS via", "1L AS weight", "item_id AS skip"
    )
    matrix = cooccurrence.find_neighbours(
        _to_item_memberships(non_crawler_items), limits=limits
    ).materialized()
    right_lists = matrix.packed.selectExpr(
        "source AS via", "entries.target AS targets", "entries.score AS amounts"
    )
    right = (matrix.loose or matrix.rows().limit(0)).selectExpr(
        "source AS via", "target", "score AS value"
    )
    if has_crawlers:
        crawler_items = lookup_join(user_items, crawlers, ["user_id"], "left_semi")
        crawler_items = materialize(
            crawler_items.selectExpr(
                "concat('user ', user_id) AS via", "item_id", "1L AS value"
            )
        )
        overlaps = materialize(
            user_items.join(crawler_items, "item_id").groupBy("user_id", "via").count()
        )
        item_key_col = F.expr("concat('item ', via)")
        left = left.withColumn("via", item_key_col).union(
            overlaps.selectExpr("*", "NULL")
        )
        right = right.withColumn("via", item_key_col).union(crawler_items)
        right_lists = right_lists.withColumn("via", item_key_col)
    top_candidates = (
        multiply(left, right, ScoringRule(top=k), limits, right_lists)
        .ranked()
        .toDF("user_id", "rank", "ordinal", "score")
    )
    return lookup_join(top_candidates, item_ordinals, ["ordinal"]).select(
        "user_id", "rank", "item_id", "score"
    )


def compute_coverage(
    raw_history: DataFrame, limits: PartitionLimits = PartitionLimits()
) -> DataFrame:
    """Compute one row of exact suggestion coverage metrics from the parsed but uncleaned history lines."""
    line_counts = materialize(raw_history.groupBy("user_id", "item_id").count())
    user_items = line_counts.filter(HAS_IDS_CONDITION)
    sum_metrics = {
        "n_lines": line_counts,
        "n_rejected": line_counts.filter(f"({HAS_IDS_CONDITION}) IS NOT TRUE"),
    }
    count_metrics = {
        "n_users": user_items.select("user_id").distinct(),
        "n_items": user_items.select("item_id").distinct(),
        "items_with_neighbours": cooccurrence.get_cooccurring_members(
            _to_item_memberships(user_items)
        ),
        "users_with_neighbours": cooccurrence.get_cooccurring_members(
            to_user_memberships(user_items)
        ),
        "users_with_suggestions": cooccurrence.find_neighbours(
            to_user_memberships(user_items), MIN_NEIGHBOUR_SIMILARITY, 1, limits
        ).rows(),
    }
    metric_rows = union_all(
        *(
            df.selectExpr(f"'{name}' AS measure", "count")
            for name, df in sum_metrics.items()
        ),
        *(
            df.selectExpr(f"'{name}' AS measure", "1L AS count")
            for name, df in count_metrics.items()
        ),
    )
    return metric_rows.selectExpr(
        *(
            f"coalesce(sum(count) FILTER (WHERE measure = '{name}'), 0) AS {name}"
            for name in (*sum_metrics, *count_metrics)
        )
    )
