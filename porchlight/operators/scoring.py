"""Convert user actions into profile rows.

A profile is a table of ``(user_id, kind, city, district, block, community, bedrooms, price, score)``. A row of kind
``need`` counts one combination of the six tag values. A row of kind ``tag`` scores a single value and has ``''`` in the
other five columns. An action is a row of ``(user_id, action, <six tag values>, n)``, where ``n`` counts occurrences.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.operators.frames import union_all
from porchlight.operators.listings import LISTING_KEY
from porchlight.rules import BLANK_VALUES, POINTS, TAGS, Points

PROFILE_KEY = ["user_id", "kind", *TAGS]

# The name and value of a tag row's only non-empty tag column.
TAG_NAME_EXPR = (
    "CASE " + " ".join(f"WHEN {tag} != '' THEN '{tag}'" for tag in TAGS) + " END"
)
TAG_VALUE_EXPR = f"concat({', '.join(TAGS)})"


def to_tag_rows(tag_values: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert ``(user_id, tag, tag_value)`` rows to profile keys, dropping blank values."""
    tag_exprs = (f"if(tag = '{tag}', tag_value, '') AS {tag}" for tag in TAGS)
    non_blank = tag_values.filter(f"tag_value NOT IN {BLANK_VALUES}")
    return non_blank.selectExpr(
        "string(user_id) AS user_id", "'tag' AS kind", *tag_exprs, *extra_columns
    )


def get_tag_scores(profile: DataFrame) -> DataFrame:
    """Return a profile's tag rows as ``(user_id, tag, tag_value, score)``."""
    tags = profile.filter("kind = 'tag'")
    return tags.selectExpr(
        "user_id", f"{TAG_NAME_EXPR} AS tag", f"{TAG_VALUE_EXPR} AS tag_value", "score"
    )


def explode_profile_keys(combinations: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each combination of six tag values into profile keys: one need, plus one tag per non-blank value.

    The ``part`` column is 0 for the need and otherwise the tag's one-based position in ``TAGS``.
    """
    exploded = combinations.selectExpr(
        "user_id", *TAGS, *extra_columns, f"explode(sequence(0, {len(TAGS)})) AS part"
    )
    non_blank = exploded.filter(
        f"elt(part + 1, 'need', {', '.join(TAGS)}) NOT IN {BLANK_VALUES}"
    )
    tag_exprs = (
        f"if(part = 0 OR part = {position}, {tag}, '') AS {tag}"
        for position, tag in enumerate(TAGS, start=1)
    )
    return non_blank.selectExpr(
        "user_id",
        "if(part = 0, 'need', 'tag') AS kind",
        *tag_exprs,
        *extra_columns,
        "part",
    )


def build_search_actions(
    searches: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate searches, which already contain the six tag values, into actions."""
    counts = searches.groupBy("user_id", *TAGS, *extra_columns).count()
    return counts.selectExpr(
        "user_id", "'search' AS action", *TAGS, "count AS n", *extra_columns
    )


def build_listing_actions(
    events: DataFrame, listing_tags: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``(user_id, action, inventory_id, is_marketing)`` rows into actions. Unknown listings get ``''`` tags.

    Events are pre-aggregated before the join, which reduces a crawler's views to one row per distinct listing.
    """
    counts = events.groupBy("user_id", "action", *LISTING_KEY, *extra_columns).count()
    tag_exprs = (f"coalesce({tag}, '') AS {tag}" for tag in TAGS)
    tagged = counts.join(listing_tags, LISTING_KEY, "left")
    return tagged.selectExpr(
        "string(user_id) AS user_id", "action", *tag_exprs, "count AS n", *extra_columns
    )


def compute_gains(
    actions: DataFrame, points: Points = POINTS, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute unaggregated score increments: each occurrence adds 1 to the need and the action's points to each tag."""

    def build_points_array(tag_points: Mapping[str, int]) -> str:
        return f"array{(1, *(int(tag_points.get(tag, 0)) for tag in TAGS))}"

    cases = " ".join(
        f"WHEN '{action}' THEN {build_points_array(points.get(action, {}))}"
        for action in POINTS
    )
    rows = explode_profile_keys(
        actions.selectExpr("*", f"CASE action {cases} END AS amounts"),
        "amounts",
        "n",
        *extra_columns,
    )
    return rows.selectExpr(*PROFILE_KEY, *extra_columns, "n * amounts[part] AS score")


def compute_flat_gains(actions: DataFrame, score: int | Column) -> DataFrame:
    """Give every tag value of each action the same score increment, including location tags. Needs are excluded."""
    rows = explode_profile_keys(actions, "n").filter("kind = 'tag'")
    return rows.withColumn("score", F.col("n") * score).drop("n", "part")


def total(*dfs: DataFrame) -> DataFrame:
    """Union profiles and score increments and sum the scores per key. Rows with a zero score are kept."""
    return union_all(*dfs).groupBy(*PROFILE_KEY).agg(F.expr("sum(score) AS score"))


def apply_gains(profile: DataFrame, gains: DataFrame) -> DataFrame:
    """Add the score increments to the current scores and return only the profile rows to upsert."""
    current = profile.withColumnRenamed("score", "held")
    return (
        total(gains)
        .join(current, PROFILE_KEY, "left")
        .selectExpr(*PROFILE_KEY, "score + coalesce(held, 0) AS score")
    )
