"""Rank a profile's tag values and needs, and find matching listings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from porchlight.functions.text import parse_unsigned_int
from porchlight.operators.frames import lookup_join, top_k_per_group
from porchlight.operators.listings import LISTING_KEY
from porchlight.operators.scoring import get_tag_scores
from porchlight.rules import BLANK_VALUES, ON_SALE, TAGS
from porchlight.sources.scratch import materialize

# Tags that a need may leave blank, mapped to the index column each is matched against.
_OPTIONAL_TAGS = {
    "district": "district_id",
    "block": "block_id",
    "community": "community_id",
    "bedrooms": "bedrooms",
    "price": "price_tier",
}


def rank_tag_values(profile: DataFrame) -> DataFrame:
    """Rank tag values per user and tag by descending score, breaking ties by value."""
    window = Window.partitionBy("user_id", "tag").orderBy(F.desc("score"), "tag_value")
    return get_tag_scores(profile).withColumn("rank", F.row_number().over(window))


def get_needs(profile: DataFrame) -> DataFrame:
    """Return a profile's need rows, with their count as ``cnt``."""
    return profile.filter("kind = 'need'").selectExpr("user_id", *TAGS, "score AS cnt")


def need_rank(field: str, descending: bool = True) -> Column:
    """Rank each user's needs by ``cnt`` or by a tag parsed as an integer. Unparseable tag values default to 1."""
    if field not in ("cnt", *TAGS):
        raise ValueError(f"a need has no field {field!r}")
    value = (
        F.col(field)
        if field == "cnt"
        else F.coalesce(parse_unsigned_int(field, 9), F.lit(1))
    )
    return F.row_number().over(
        Window.partitionBy("user_id").orderBy(
            value.desc() if descending else value, *TAGS
        )
    )


def get_top_needs(profile: DataFrame) -> DataFrame:
    """Return each user's most frequent need among those that have a city and have not decayed to 0."""
    active_needs = get_needs(profile).filter(f"cnt > 0 AND city NOT IN {BLANK_VALUES}")
    return top_k_per_group(active_needs, ["user_id"], [F.desc("cnt"), *TAGS], 1).drop(
        "rank"
    )


def fitting_listings(needs: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """Given one need per user, return the ``k`` most recently updated matching listings on sale. Blanks are wildcards.

    Joining users to all listings in their city would be quadratic. Instead each listing is replicated once per tag
    mask, that is, per combination of specified tags found in the needs, and only the latest ``k`` per masked key are
    kept. Needs can then be matched with an equi-join.
    """
    bedrooms_expr = f"explode(if(bedrooms IN {BLANK_VALUES}, array(''), array_except(split(bedrooms, ';'), array(''))))"
    tag_exprs = {
        tag: f"if({tag} IN {BLANK_VALUES}, '', {tag})" for tag in _OPTIONAL_TAGS
    } | {"bedrooms": bedrooms_expr}
    criteria = materialize(
        needs.selectExpr(
            "user_id", "city", *(f"{expr} AS {tag}" for tag, expr in tag_exprs.items())
        )
    )
    # Each of the five optional tags is either specified or blank, so there are at most 32 masks.
    mask_expr = " + ".join(
        f"if({tag} = '', 0, {1 << bit})" for bit, tag in enumerate(_OPTIONAL_TAGS)
    )
    masks = sorted(
        row[0] for row in criteria.selectExpr(mask_expr).distinct().collect()
    )

    on_sale = index.filter(F.col("status") == ON_SALE).withColumn(
        "shape", F.explode(F.lit(masks).cast("array<int>"))
    )
    masked_tags = (
        f"if(getbit(shape, {bit}) = 1, string({column}), '') AS {tag}"
        for bit, (tag, column) in enumerate(_OPTIONAL_TAGS.items())
    )
    masked_listings = on_sale.selectExpr(
        "string(city_id) AS city", *masked_tags, *LISTING_KEY, "updated_at"
    )
    recency_order = [F.desc("updated_at"), "is_marketing", "inventory_id"]
    join_key = f"xxhash64({', '.join(TAGS)}) AS key"
    candidates = lookup_join(
        masked_listings.selectExpr("*", join_key),
        criteria.selectExpr(join_key).distinct(),
        ["key"],
        "left_semi",
    )
    top_per_key = top_k_per_group(candidates, TAGS, recency_order, k).drop("rank")
    top_per_user = top_k_per_group(
        lookup_join(criteria, top_per_key, TAGS), ["user_id"], recency_order, k
    )
    return top_per_user.select("user_id", "rank", *LISTING_KEY)
