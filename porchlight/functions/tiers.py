"""Price tiers and quality ranks. Profiles and the listing index intentionally treat tier boundaries differently."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from porchlight.functions.text import lookup
from porchlight.rules import (
    GRADES,
    INDEX_PRICE_UPPER_BOUND,
    PROFILE_PRICE_UPPER_BOUND,
    PRICE_TIER_LOWER_BOUNDS,
)

_TIER_BOUNDS = dict(
    enumerate(
        zip(
            PRICE_TIER_LOWER_BOUNDS,
            (*PRICE_TIER_LOWER_BOUNDS[1:], PROFILE_PRICE_UPPER_BOUND),
        ),
        start=1,
    )
)


def _first_matching_tier(
    price: str, comparison_op: str, last_upper_bound: int
) -> Column:
    upper_bounds = enumerate((*PRICE_TIER_LOWER_BOUNDS[1:], last_upper_bound), start=1)
    when_clauses = " ".join(
        f"WHEN {price} {comparison_op} {upper} THEN {tier}"
        for tier, upper in upper_bounds
    )
    return F.expr(
        f"CASE WHEN {price} < {PRICE_TIER_LOWER_BOUNDS[0]} THEN NULL {when_clauses} END"
    )


def profile_tier(price: str) -> Column:
    """Return the tier with ``lower <= price < upper``; null if the price is out of range."""
    return _first_matching_tier(price, "<", PROFILE_PRICE_UPPER_BOUND)


def index_tier(price: str) -> Column:
    """Return the tier with ``lower < price <= upper``, or tier 1 for a price of 0; null if out of range."""
    return _first_matching_tier(price, "<=", INDEX_PRICE_UPPER_BOUND)


def tier_lower_bound(tier: str) -> Column:
    """Return the inclusive lower price bound of a profile tier."""
    return lookup(
        tier, {tier_id: lower for tier_id, (lower, _) in _TIER_BOUNDS.items()}
    ).cast("bigint")


def tier_upper_bound(tier: str) -> Column:
    """Return the exclusive upper price bound of a profile tier."""
    return lookup(
        tier, {tier_id: upper for tier_id, (_, upper) in _TIER_BOUNDS.items()}
    ).cast("bigint")


def tier_from_bounds(lower: str, upper: str) -> Column:
    """Return the profile tier with exactly these bounds, given as numbers or decimal strings; otherwise null."""
    tier_by_range = {
        f"{start}..{end}": tier_id for tier_id, (start, end) in _TIER_BOUNDS.items()
    }
    return lookup(f"concat(string({lower}), '..', string({upper}))", tier_by_range)


def grade_rank(grade: str) -> Column:
    """Rank a grade, with 1 as the best. Unknown and null grades rank after all known ones."""
    known_rank = lookup(
        grade, {name: rank for rank, name in enumerate(GRADES, start=1)}
    )
    return F.coalesce(known_rank, F.lit(len(GRADES) + 1))
