"""Content-based suggestions: rank listings by a user's total interest score for their tags.

Scoring every listing in a city for every user there would be quadratic. Instead, listings are grouped by bedrooms,
price tier and *location* (``place``): a city, district, block or community together with its ancestors. Listings in a
group share the same lower bound on their score, so each group keeps only its first ``k`` listings. Groups are scored
only in locations that the user has a score for, and the top ``k`` groups per location contain all their top listings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.operators.frames import lookup_join, top_k_per_group
from porchlight.rules import BLANK_VALUES, TAGS
from porchlight.session import core_count, run_concurrently
from porchlight.sources.scratch import materialize

_PLACES, _TRAITS = TAGS[:4], TAGS[4:]
_GROUPS_PER_CHUNK = 256
_SALT_BUCKETS_PER_CORE = 4


def find_top_matching_listings(
    scores: DataFrame, listings: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` listings per user and city as ``(user_id, city, rank, inventory_id, is_marketing, score)``.

    ``scores`` has ``(user_id, tag, tag_value, score)`` rows with non-negative scores; its city rows define each user's
    cities. ``listings`` has the listing key and six tags. A listing's score is the sum of the user's scores for its
    tag values, and must be positive. Ties are broken by own (non-marketing) listings first, then by the lowest id.
    """
    if k < 1:
        raise ValueError("a list holds at least one listing")
    relevant_scores = scores.filter(
        f"tag_value NOT IN {BLANK_VALUES} AND (tag = 'city' OR score > 0)"
    )
    scores, groups = run_concurrently(
        scores.sparkSession,
        lambda: materialize(relevant_scores),
        lambda: materialize(_group_listings(listings, k)),
    )
    # Each of these maps corresponds to a single stored cell.
    map_template = "map_from_entries(collect_list(struct(tag_value, score)) FILTER (WHERE tag = '{0}')) AS for_{0}"
    trait_scores = (
        scores.filter(f"tag IN {_TRAITS}")
        .groupBy("user_id")
        .agg(*(F.expr(map_template.format(tag)) for tag in _TRAITS))
    )
    user_locations = lookup_join(
        _score_user_locations(scores, groups), trait_scores, ["user_id"], "left"
    )

    # Select candidates within each user-location row. Scores are negated so that the highest sort first.
    total_score_expr = " + ".join(
        [
            "points",
            *(f"coalesce(try_element_at(for_{tag}, one.{tag}), 0)" for tag in _TRAITS),
        ]
    )
    scored_groups_expr = f"transform(shelf, (one, n) -> struct(-({total_score_expr}) AS lack, one.firsts[0] AS listing, n AS n))"
    expand_group_lambda = "one -> transform(shelf[one.n].firsts, listing -> struct(one.lack AS lack, listing AS listing))"
    candidates_expr = f"flatten(transform(filter({_smallest_n_expr(scored_groups_expr, k)}, one -> one.lack < 0), {expand_group_lambda}))"
    # Users are skewed towards a few cities, so salt city-level keys and replicate the city's groups to every bucket.
    num_buckets_expr = f"if(size(place) = 1, {_SALT_BUCKETS_PER_CORE * core_count(scores.sparkSession)}, 1)"
    group_chunks = _chunk_groups(groups).withColumn(
        "lane", F.expr(f"explode(sequence(0, {num_buckets_expr} - 1))")
    )
    user_locations = user_locations.withColumn(
        "lane", F.expr(f"pmod(hash(user_id), {num_buckets_expr})")
    )
    candidates = lookup_join(user_locations, group_chunks, ["place", "lane"])
    candidates = candidates.selectExpr(
        "user_id",
        "place[0] AS city",
        f"{_smallest_n_expr(candidates_expr, k)} AS offers",
    )

    # A listing's score is exact at its most specific location and a lower bound at the others, so keep the highest.
    merged = F.expr(
        f"{_smallest_n_expr('flatten(collect_list(offers))', k * len(_PLACES))} AS offers"
    )
    merged = (
        candidates.repartition("user_id", "city").groupBy("user_id", "city").agg(merged)
    )
    first_match_lambda = (
        "listing -> offers[array_position(offers.listing, listing) - 1]"
    )
    top_k_expr = f"posexplode(transform(slice(array_distinct(offers.listing), 1, {k}), {first_match_lambda}))"
    return merged.selectExpr("user_id", "city", top_k_expr).selectExpr(
        "user_id",
        "city",
        "pos + 1 AS rank",
        "col.listing.inventory_id",
        "col.listing.is_marketing",
        "-col.lack AS score",
    )


def _smallest_n_expr(array_expr: str, n: int) -> str:
    return f"slice(sort_array({array_expr}), 1, {n})"


def _chunk_groups(groups: DataFrame) -> DataFrame:
    """Collect each location's groups into arrays of bounded size, returning one ``(place, shelf)`` row per chunk."""
    chunk_index_col = F.expr(
        f"row_number() OVER (PARTITION BY place ORDER BY {', '.join(_TRAITS)}) DIV {_GROUPS_PER_CHUNK}"
    )
    chunk_col = F.collect_list(F.struct(*_TRAITS, "firsts")).alias("shelf")
    return materialize(
        groups.withColumn("part", chunk_index_col)
        .groupBy("place", "part")
        .agg(chunk_col)
        .drop("part")
    )


def _group_listings(listings: DataFrame, k: int) -> DataFrame:
    """Return each group's first ``k`` listings as ``(place, bedrooms, price, firsts)``.

    ``place`` is the path through the location hierarchy, starting at the city.
    """
    location_paths = ", ".join(
        f"array({', '.join(_PLACES[:depth])})" for depth in range(1, len(_PLACES) + 1)
    )
    listing_key_expr = "struct(is_marketing, inventory_id) AS listing"
    group_cols = ["place", *_TRAITS]
    exploded = listings.selectExpr(
        f"explode(array({location_paths})) AS place", *_TRAITS, listing_key_expr
    )
    top_listings = top_k_per_group(
        exploded.filter(f"element_at(place, -1) NOT IN {BLANK_VALUES}"),
        group_cols,
        ["listing"],
        k,
    )
    return top_listings.groupBy(*group_cols).agg(
        F.expr("sort_array(collect_list(listing)) AS firsts")
    )


def _score_user_locations(scores: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``(user_id, place, points)`` for a user's cities and their locations there, including ancestor scores."""
    tag_key = ["tag", "tag_value"]
    leaf_tag_exprs = (
        f"element_at(array{_PLACES}, size(place)) AS tag",
        "element_at(place, -1) AS tag_value",
    )
    user_locations = lookup_join(
        scores,
        groups.select("place").distinct().selectExpr("place", *leaf_tag_exprs),
        tag_key,
    )
    path_levels = user_locations.selectExpr(
        "user_id", "place", "posexplode(place) AS (depth, tag_value)"
    )
    path_levels = path_levels.withColumn("tag", F.expr(f"array{_PLACES}[depth]"))
    location_scores = lookup_join(path_levels, scores, ["user_id", *tag_key]).groupBy(
        "user_id", "place"
    )
    location_scores = location_scores.agg(
        F.expr("sum(score) AS points"), F.expr("min(depth) = 0 AS in_own_city")
    )
    return location_scores.filter("in_own_city").drop("in_own_city")
