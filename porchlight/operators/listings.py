"""Transformations for own and marketing listings: tags, grades, article mapping and listing index rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.functions.tiers import (
    grade_rank,
    index_tier,
    profile_tier,
    tier_upper_bound,
    tier_lower_bound,
)
from porchlight.functions.times import timestamp_ntz_literal
from porchlight.operators.frames import with_group_row_number
from porchlight.rules import GRADES, ON_SALE, OWN_RESOURCE, TAGS

LISTING_KEY = ["inventory_id", "is_marketing"]
INDEX_SCHEMA = (
    "inventory_id bigint, city_id bigint, district_id bigint, block_id bigint, community_id bigint, bedrooms int, "
    "price bigint, price_tier int, inventory_type string, inventory_type_id int, is_real int, status int, "
    "survey_status int, updated_at timestamp_ntz, is_marketing int, provider_id bigint"
)
INDEX_COLUMNS = [column.split()[0] for column in INDEX_SCHEMA.split(", ")]
PAGE_SIZE = 1000

_TAG_SOURCE_COLUMNS = (
    "city_id",
    "district_id",
    "block_id",
    "community_id",
    "bedrooms",
    "price",
)
_HAS_DATES_CONDITION = "created_at IS NOT NULL AND updated_at IS NOT NULL"
_NO_GRADE = "0"
_INSPECTED = 2


def union_listings(own: DataFrame, marketing: DataFrame, *columns: str) -> DataFrame:
    """Union the given columns of both listing types. Their ids overlap, so ``is_marketing`` is part of the key."""
    return own.selectExpr("id AS inventory_id", "0 AS is_marketing", *columns).union(
        marketing.selectExpr("id AS inventory_id", "1 AS is_marketing", *columns)
    )


def with_price_tiers(listings: DataFrame) -> DataFrame:
    """Add the profile tier of ``price`` with its bounds, and the index tier."""
    bounds = {
        "lower_price": tier_lower_bound("profile_tier"),
        "upper_price": tier_upper_bound("profile_tier"),
    }
    tiered = listings.withColumn("profile_tier", profile_tier("price"))
    return tiered.withColumns(bounds | {"index_tier": index_tier("price")})


def _join_house_locations(house: DataFrame, community: DataFrame) -> DataFrame:
    locations = community.selectExpr(
        "id AS community_id", "city_id", "district_id", "block_id"
    )
    return house.selectExpr("id AS house_id", "community_id", "bedrooms").join(
        locations, "community_id", "left"
    )


def tags(
    inventory: DataFrame, house: DataFrame, community: DataFrame, marketing: DataFrame
) -> DataFrame:
    """Return each listing's six tag values as strings, ``''`` if unknown. Own listings use their community's city."""
    own = inventory.select("id", "house_id", "price").join(
        _join_house_locations(house, community), "house_id", "left"
    )
    tiered = union_listings(own, marketing, *_TAG_SOURCE_COLUMNS).withColumn(
        "price", profile_tier("price")
    )
    tag_exprs = (
        f"coalesce(string({source}), '') AS {tag}"
        for tag, source in zip(TAGS, _TAG_SOURCE_COLUMNS)
    )
    return tiered.selectExpr(*LISTING_KEY, *tag_exprs)


def article_listings(article: DataFrame) -> DataFrame:
    """Map each article to its listing. Article ids with multiple rows are ambiguous and are dropped."""
    grouped = article.groupBy("id").agg(
        F.expr("count(*) AS copies"),
        F.expr("max(inventory_id) AS inventory_id"),
        F.expr("max(resource) AS resource"),
    )
    is_marketing_expr = f"if(resource <=> {OWN_RESOURCE}, 0, 1) AS is_marketing"
    return grouped.filter("copies = 1").selectExpr(
        "id AS article_id", "inventory_id", is_marketing_expr
    )


def with_listing_exists(
    rows: DataFrame, inventory: DataFrame, marketing: DataFrame
) -> DataFrame:
    """Add a ``listing_exists`` flag indicating whether the referenced listing still exists."""
    joined = rows.join(
        union_listings(inventory, marketing, "true AS found"), LISTING_KEY, "left"
    )
    return joined.selectExpr(*rows.columns, "found IS NOT NULL AS listing_exists")


def best_grades(levels: DataFrame) -> DataFrame:
    """Return each listing's best grade as ``inventory_type`` and its sortable rank as ``inventory_type_id``."""
    grade = F.expr(f"coalesce(inventory_type, '{_NO_GRADE}') AS inventory_type")
    ranked_grade = F.struct(
        grade_rank("inventory_type").alias("inventory_type_id"), grade
    )
    best = (
        levels.filter("inventory_id IS NOT NULL")
        .groupBy("inventory_id")
        .agg(F.min(ranked_grade).alias("best"))
    )
    return best.select("inventory_id", "best.inventory_type", "best.inventory_type_id")


def build_own_index(
    inventory: DataFrame, house: DataFrame, community: DataFrame, levels: DataFrame
) -> DataFrame:
    """Build index rows for own listings with both timestamps. Unlike :func:`tags`, this uses the listing's own city."""
    return (
        inventory.filter(_HAS_DATES_CONDITION)
        .withColumnRenamed("id", "inventory_id")
        .join(
            _join_house_locations(house, community).drop("city_id"), "house_id", "left"
        )
        .join(best_grades(levels), "inventory_id", "left")
        .fillna({"inventory_type": _NO_GRADE, "inventory_type_id": 0})
        .withColumns({"price_tier": index_tier("price"), "is_marketing": F.lit(0)})
        .selectExpr(*INDEX_COLUMNS)
    )


def build_marketing_index(marketing: DataFrame, seed: int = 0) -> DataFrame:
    """Build index rows for marketing listings with both timestamps.

    They have no grade, so each gets a rank hashed from its id and the seed, which interleaves them with own listings.
    """
    derived_columns = {
        "inventory_id": F.col("id"),
        "price_tier": index_tier("price"),
        "inventory_type": F.lit(_NO_GRADE),
        "inventory_type_id": F.pmod(
            F.xxhash64(F.lit(seed), "id"), F.lit(len(GRADES) + 1)
        ).cast("int"),
        "is_real": F.lit(1),
        "status": F.lit(ON_SALE),
        "survey_status": F.lit(_INSPECTED),
        "is_marketing": F.lit(1),
    }
    return (
        marketing.filter(_HAS_DATES_CONDITION)
        .withColumns(derived_columns)
        .selectExpr(*INDEX_COLUMNS)
    )


def filter_changed_since(listings: DataFrame, watermark: datetime | None) -> DataFrame:
    """Keep listings with both timestamps, updated strictly after the watermark if given. The filter is pushed down."""
    timestamped = listings.filter(_HAS_DATES_CONDITION)
    return (
        timestamped
        if watermark is None
        else timestamped.filter(F.col("updated_at") > timestamp_ntz_literal(watermark))
    )


def with_pagination(listings: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add the zero-based ``page`` and position in the page (``place``), ordered by id within each listing type."""
    if page_size < 1:
        raise ValueError("a page holds at least one listing")
    return with_group_row_number(
        listings, ["is_marketing"], "inventory_id", "_number"
    ).selectExpr(
        *listings.columns,
        f"_number DIV {page_size} AS page",
        f"int(_number % {page_size}) AS place",
    )
