"""Saved demands (users' saved search forms, one per city) and the interest scores derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.functions.text import to_string_or_empty, lookup
from porchlight.functions.tiers import tier_from_bounds
from porchlight.operators.frames import top_k_per_group
from porchlight.operators.scoring import to_tag_rows
from porchlight.rules import DEMAND_JSON_KEYS, POINTS, TAGS, Points

# SQL expressions that extract each tag's values from a form. Forms have no community field.
_TAG_VALUE_EXPRS = {
    "city": "split(city, ';')",
    "district": "split(district_id, ';')",
    "block": "split(block_id, ';')",
    "bedrooms": "split(bedrooms, ';')",
    "price": "split(price, ';')",
}


def with_price_tier(demands: DataFrame) -> DataFrame:
    """Add the ``price_tier`` whose bounds exactly match the demand's price range, or null if none does."""
    return demands.withColumn(
        "price_tier", tier_from_bounds("lower_price", "upper_price")
    )


def _normalize_forms(demands: DataFrame) -> DataFrame:
    """Add the ``city`` and ``price`` tag values, and replace null list fields with empty strings."""
    with_tags = with_price_tier(demands).withColumns(
        {
            "city": to_string_or_empty("city_id"),
            "price": to_string_or_empty("price_tier"),
        }
    )
    return with_tags.drop("price_tier").fillna(
        "", ["district_id", "block_id", "bedrooms"]
    )


def _get_first_form_per_key(demands: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    first_forms = top_k_per_group(
        demands.dropna(subset=list(key_cols)), key_cols, ["id"], 1
    )
    return _normalize_forms(
        first_forms.drop("rank").withColumnRenamed("id", "demand_id")
    )


def get_first_form_per_city(demands: DataFrame) -> DataFrame:
    """Deduplicate forms by user and city, keeping the one with the lowest id."""
    return _get_first_form_per_key(demands, ["user_id", "city_id"])


def get_first_form_per_user(demands: DataFrame) -> DataFrame:
    """Deduplicate forms by user across all cities, keeping the one with the lowest id."""
    return _get_first_form_per_key(demands, ["user_id"])


def _explode_locations(forms: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Explode the district list, pairing each district with the block at the same position."""
    districts_expr = "posexplode(split(trim(TRAILING ';' FROM district_id), ';')) AS (position, district)"
    base_cols = ["demand_id", "user_id", "city", "bedrooms", "price", *extra_cols]
    exploded = forms.withColumn("blocks", F.split("block_id", ";")).selectExpr(
        *base_cols, "blocks", districts_expr
    )
    return exploded.selectExpr(
        *base_cols, "district", "coalesce(get(blocks, position), '') AS block"
    )


def _count_needs(needs: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    group_cols = [
        "demand_id",
        "user_id",
        "city",
        "district",
        "block",
        "bedrooms",
        "price",
        *extra_cols,
    ]
    return needs.groupBy(*group_cols).agg(F.expr("count(*) AS n"))


def build_expanded_needs(
    forms: DataFrame, community: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one need per selected block. Block ``0`` expands to all blocks in its district, each with its own city."""
    blocks = community.filter("block_id != 0").selectExpr(
        "string(district_id) AS district",
        "'0' AS block",
        "string(block_id) AS each_block",
        "coalesce(string(city_id), '') AS each_city",
    )
    joined = _explode_locations(forms, extra_cols).join(
        blocks.distinct(), ["district", "block"], "left"
    )
    needs = joined.withColumns(
        {
            "city": F.coalesce("each_city", "city"),
            "block": F.coalesce("each_block", "block"),
        }
    )
    return _count_needs(needs.filter("block != '0'"), extra_cols)


def build_paired_needs(forms: DataFrame) -> DataFrame:
    """Build one need per district and block pair, treating ``0`` as "any" without expanding it."""
    return _count_needs(
        _explode_locations(forms, ()).replace("0", "", ["district", "block"]), ()
    )


def changed(forms: DataFrame, scored: DataFrame) -> DataFrame:
    """Return forms that were never scored (``reason`` is "new") or whose ``updated_at`` differs ("changed")."""
    stored = scored.selectExpr(
        "user_id AS owner",
        "city_id AS city",
        "updated_at AS stored_updated_at",
        "true AS known",
    )
    joined = forms.withColumn("owner", to_string_or_empty("user_id")).join(
        stored, ["owner", "city"], "left"
    )
    pending = joined.filter("known IS NULL OR NOT updated_at <=> stored_updated_at")
    return pending.withColumn("reason", F.expr("if(known, 'changed', 'new')")).drop(
        "owner", "known"
    )


def to_stored_forms(forms: DataFrame) -> DataFrame:
    """Convert forms to the profile store schema: the user id and six form fields as strings, plus ``updated_at``."""
    field_exprs = (
        f"coalesce(string({name}), '') AS {name}"
        for name in ("user_id", *DEMAND_JSON_KEYS)
    )
    return forms.selectExpr(*field_exprs, "updated_at")


def filter_changed_forms(forms: DataFrame, previous: DataFrame) -> DataFrame:
    """Return forms that differ from the user's previous form in any field, or that have no previous form."""
    join_condition = " AND ".join(
        f"coalesce(string(new.{name}), '') = old.{name}"
        for name in ("user_id", *DEMAND_JSON_KEYS)
    )
    return forms.alias("new").join(
        previous.alias("old"), F.expr(join_condition), "left_anti"
    )


def _explode_tag_values(
    forms: DataFrame, tags: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    stack_args = ", ".join(f"'{tag}', {_TAG_VALUE_EXPRS[tag]}" for tag in tags)
    by_tag = forms.selectExpr(
        "user_id", *extra_cols, f"stack({len(tags)}, {stack_args}) AS (tag, entries)"
    )
    return by_tag.selectExpr(
        "string(user_id) AS user_id",
        *extra_cols,
        "tag",
        "explode(entries) AS tag_value",
    )


def _compute_gains(
    needs: DataFrame,
    tag_values: DataFrame,
    points: Points,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    need_gains = needs.withColumn("community", F.lit("")).selectExpr(
        "string(user_id) AS user_id", "'need' AS kind", *TAGS, *extra_cols, "n AS score"
    )
    tag_gains = tag_values.withColumn(
        "score", F.coalesce(lookup("tag", points["demand"]), F.lit(0))
    )
    return need_gains.union(to_tag_rows(tag_gains, *extra_cols, "score"))


def compute_full_gains(
    forms: DataFrame,
    community: DataFrame,
    points: Points = POINTS,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute each form's profile gains: its expanded needs, plus points once per distinct tag value."""
    needs = build_expanded_needs(forms, community, extra_cols)
    form_cols = ["demand_id", *extra_cols]
    blocks = needs.selectExpr("string(user_id)", *form_cols, "'block'", "block")
    tag_values = (
        _explode_tag_values(forms, ["city", "district", "bedrooms", "price"], form_cols)
        .union(blocks)
        .distinct()
    )
    return _compute_gains(needs, tag_values, points, extra_cols)


def compute_incremental_gains(
    forms: DataFrame, previous: DataFrame, points: Points = POINTS
) -> DataFrame:
    """Compute incremental profile gains: paired needs, plus points for tag values not in the previous form."""
    tags = list(_TAG_VALUE_EXPRS)
    new_values = _explode_tag_values(forms, tags).subtract(
        _explode_tag_values(_normalize_forms(previous), tags)
    )
    return _compute_gains(build_paired_needs(forms), new_values, points)
