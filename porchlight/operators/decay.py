"""Interest score decay for a whole profile, selected tag values, or the needs in one city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.functions.decay import validate_decay_rate, decayed, apply_decay_steps
from porchlight.functions.text import lookup
from porchlight.operators.frames import lookup_join
from porchlight.operators.scoring import (
    PROFILE_KEY,
    TAG_NAME_EXPR,
    to_tag_rows,
    explode_profile_keys,
)
from porchlight.rules import DECAY_RATES, Rates

# Unroll up to this many decay steps so that they stay in whole-stage codegen.
_UNROLLED_STEPS = 14


def validate_rates(rates: Rates) -> Rates:
    """Return validated decay rates for every tag and for ``need``, using the defaults for any omitted."""
    if unknown_tags := set(rates) - set(DECAY_RATES):
        raise ValueError(f"no such tag: {', '.join(sorted(unknown_tags))}")
    return {
        name: validate_decay_rate(rate)
        for name, rate in {**DECAY_RATES, **rates}.items()
    }


def get_row_decay_rate(rates: Rates) -> Column:
    """Return an expression for a profile row's decay rate, with ``rates`` resolved by :func:`validate_rates`."""
    return lookup(f"if(kind = 'need', 'need', {TAG_NAME_EXPR})", validate_rates(rates))


def after_nights(
    profile: DataFrame, nights: int = 1, rates: Rates = DECAY_RATES
) -> DataFrame:
    """Apply ``nights`` nightly decays to the profile in one pass, without a shuffle. Rows that reach 0 are kept."""
    if nights < 0:
        raise ValueError("the number of nights must not be negative")
    with_rate = profile.withColumn("_rate", get_row_decay_rate(rates))
    score, rate = F.col("score"), F.col("_rate")
    if nights > _UNROLLED_STEPS:
        return with_rate.withColumn(
            "score", apply_decay_steps(score, rate, F.lit(nights))
        ).drop("_rate")
    for _ in range(nights):
        with_rate = with_rate.withColumn("score", decayed(score, rate))
    return with_rate.drop("_rate")


def _decay_per_hit(profile: DataFrame, hits: DataFrame, rate: float) -> DataFrame:
    """Decay each row once per occurrence of its key in ``hits``. Missing keys are inserted with score 0."""
    combined = profile.selectExpr(*PROFILE_KEY, "score", "0 AS hit").union(
        hits.selectExpr(*PROFILE_KEY, "0L", "1")
    )
    decayed_score = apply_decay_steps(
        F.sum("score"), F.lit(validate_decay_rate(rate)), F.sum("hit")
    )
    return combined.groupBy(*PROFILE_KEY).agg(decayed_score.alias("score"))


def decay_tag_values(profile: DataFrame, targets: DataFrame, rate: float) -> DataFrame:
    """Return the profile with each distinct ``(user_id, tag, tag_value)`` in ``targets`` decayed once."""
    return _decay_per_hit(profile, to_tag_rows(targets).distinct(), rate)


def decay_city_needs(profile: DataFrame, targets: DataFrame, rate: float) -> DataFrame:
    """Return the profile with the needs for each ``(user_id, city_id)`` in ``targets`` decayed once.

    Each matching need also decays its tag values once, including values shared with needs in other cities.
    """
    cities = targets.selectExpr(
        "string(user_id) AS user_id", "string(city_id) AS city"
    ).distinct()
    needs = lookup_join(
        profile.filter("kind = 'need'"), cities, ["user_id", "city"], "left_semi"
    )
    return _decay_per_hit(profile, explode_profile_keys(needs), rate)
