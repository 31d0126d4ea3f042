"""Viewing history: parse and format ``user TAB item TAB count`` lines, and build the history from views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.functions.text import (
    parse_signed_int,
    split_literal,
    parse_unsigned_int,
)
from porchlight.operators.frames import with_columns_evaluated_once
from porchlight.operators.listings import LISTING_KEY
from porchlight.rules import BLANK_VALUES

HAS_IDS_CONDITION = "user_id != '' AND item_id != ''"


def fields(lines: DataFrame, separator: str = "\t") -> DataFrame:
    """Parse ``line`` into ``user_id`` and ``item_id`` (unmodified strings) and ``cnt`` (null if malformed)."""
    with_fields = with_columns_evaluated_once(
        lines, _fields=split_literal("line", separator, 4)
    )
    columns = {
        "user_id": F.get("_fields", 0),
        "item_id": F.get("_fields", 1),
        "cnt": parse_signed_int("get(_fields, 2)"),
    }
    return with_fields.withColumns(columns).drop("line", "_fields")


def clean(lines: DataFrame, separator: str = "\t") -> DataFrame:
    """Parse lines and keep those with a user and an item. Any non-empty string is a valid id; duplicates are kept."""
    return fields(lines, separator).filter(HAS_IDS_CONDITION)


def clean_numeric(lines: DataFrame, separator: str = "\t") -> DataFrame:
    """Parse lines and keep those with all-digit ids, cast to integers so that ``007`` equals ``7``."""
    numeric_ids = {name: parse_unsigned_int(name) for name in ("user_id", "item_id")}
    return (
        fields(lines, separator)
        .withColumns(numeric_ids)
        .filter("user_id IS NOT NULL AND item_id IS NOT NULL")
    )


def ratings(lines: DataFrame, separator: str = "\t") -> DataFrame:
    """Return numeric ``(user_id, item_id, rating)`` rows for matrix factorization, one per fully valid line."""
    return (
        clean_numeric(lines, separator)
        .filter("cnt IS NOT NULL")
        .selectExpr("user_id", "item_id", "cnt AS rating")
    )


def format_lines(history: DataFrame, separator: str = "\t") -> DataFrame:
    """Format history rows as the delimited lines that :func:`clean` parses."""
    return history.select(
        F.concat_ws(separator, "user_id", "item_id", "cnt").alias("line")
    )


def collect_viewed_lists(history: DataFrame) -> DataFrame:
    """Collect each user's rows into a sorted array, with its row count and distinct item count."""
    viewed_lists = history.groupBy("user_id").agg(
        F.expr("sort_array(collect_list(struct(item_id, cnt))) AS viewed")
    )
    # The array is sorted, so comparing each item with the previous one is enough to deduplicate it.
    distinct_items = (
        "filter(viewed, (entry, i) -> NOT entry.item_id <=> get(viewed, i - 1).item_id)"
    )
    return viewed_lists.selectExpr(
        "*",
        "bigint(size(viewed)) AS n_rows",
        f"bigint(size({distinct_items})) AS n_items",
    )


def build_history_from_views(views: DataFrame, listing_tags: DataFrame) -> DataFrame:
    """Count views per user and item in two feeds: ``listing`` (non-marketing only) and ``community`` (all listings)."""
    view_counts = (
        views.filter("inventory_id IS NOT NULL")
        .groupBy("user_id", *LISTING_KEY)
        .count()
    )
    communities = listing_tags.filter(~F.col("community").isin(*BLANK_VALUES)).select(
        *LISTING_KEY, "community"
    )
    feeds_expr = "stack(2, 'listing', if(is_marketing = 0, string(inventory_id), NULL), 'community', community)"
    return (
        view_counts.join(communities, LISTING_KEY, "left")
        .selectExpr("user_id", "count", f"{feeds_expr} AS (feed, item_id)")
        .filter("item_id IS NOT NULL")
        .groupBy("feed", "user_id", "item_id")
        .agg(F.expr("sum(count) AS cnt"))
    )
