"""Evaluate recommendation methods by how well they predict users' subsequent views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.operators.frames import lookup_join, union_all
from porchlight.sources.scratch import materialize

_TARGET_KEY = ["user_id", "item_id", "is_marketing"]


def get_newly_viewed_listings(views: DataFrame, history: DataFrame) -> DataFrame:
    """Return each user's distinct viewed listings, excluding non-marketing listings in ``history``. Ids are strings."""
    viewed = views.filter("inventory_id IS NOT NULL").withColumn(
        "item_id", F.expr("string(inventory_id)")
    )
    previously_seen = history.withColumn("is_marketing", F.lit(0))
    return (
        viewed.select(*_TARGET_KEY)
        .distinct()
        .join(previously_seen.select(*_TARGET_KEY).distinct(), _TARGET_KEY, "left_anti")
    )


def compute_hit_rates(
    methods: Mapping[str, DataFrame], targets: DataFrame, max_k: int
) -> DataFrame:
    """Compute hit rate, precision and recall at each ``k`` up to ``max_k`` for each method, over users with targets.

    ``targets`` has distinct ``(user_id, item_id, is_marketing)`` rows, and each method's DataFrame has those columns
    and ``rank``. Users without recommendations count as misses. If there are no users, counts are 0 and ratios null.
    """
    targets = materialize(targets)
    target_counts = materialize(
        targets.groupBy("user_id").agg(F.expr("count(*) AS n_targets"))
    )
    recommendations = union_all(
        *(
            df.select(F.lit(name).alias("method"), "rank", *_TARGET_KEY)
            for name, df in methods.items()
        )
    ).filter(F.col("rank") <= max_k)
    labeled = lookup_join(
        recommendations.join(target_counts, "user_id"),
        targets.withColumn("hit", F.lit(1)),
        _TARGET_KEY,
        "left",
    )
    per_user = (
        labeled.withColumn("k", F.expr(f"explode(sequence(rank, {max_k}))"))
        .groupBy("method", "k", "user_id", "n_targets")
        .agg(F.expr("count(*) AS suggested"), F.expr("count(hit) AS hits"))
    )
    method_k_grid = targets.sparkSession.range(1, max_k + 1).select(
        F.explode(F.lit(list(methods))).alias("method"), F.expr("int(id) AS k")
    )
    grouped = method_k_grid.unionByName(per_user, allowMissingColumns=True).groupBy(
        "method", "k"
    )
    n_users = f"{target_counts.count()}L"
    return grouped.agg(
        F.expr(f"{n_users} AS n_users"),
        F.expr("count(user_id) AS n_served"),
        F.expr("coalesce(sum(suggested), 0) AS n_suggested"),
        F.expr("coalesce(sum(hits), 0) AS n_hits"),
        F.expr(f"try_divide(count_if(hits > 0), {n_users}) AS hit_rate"),
        F.expr(f"try_divide(coalesce(sum(hits), 0), k * {n_users}) AS precision_at_k"),
        F.expr(
            f"try_divide(coalesce(sum(hits / n_targets), 0), {n_users}) AS recall_at_k"
        ),
    )
