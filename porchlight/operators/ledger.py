"""Apply an ordered history of gains, resets and nightly decays to a profile in one pass.

Gains are commutative, but a changed demand resets a city and nightly decay affects every score, so order matters.
Instead of replaying each user's events sequentially, every gain is tagged with its position relative to both:

* ``epoch``: the number of the user's resets that precede it;
* ``night``: the number of nightly decays that precede it.

Gains with the same epoch and night are summed map-side. A row's score then depends only on its gains since its last
reset, so even a user with a third of all requests produces just one small record per row, reset and night.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.functions.decay import decayed
from porchlight.operators.decay import get_row_decay_rate
from porchlight.operators.scoring import PROFILE_KEY, explode_profile_keys
from porchlight.rules import DECAY_RATES, Rates
from porchlight.sources.keys import Keys

ORDER_COLUMNS = ("night", "epoch")
# If no user has more resets than this, the gains since each reset are computed as conditional sums in one aggregation.
FEW_RESETS = 16


def apply_gains_and_resets(
    profile: DataFrame,
    gains: DataFrame,
    resets: DataFrame,
    nights: int = 0,
    rates: Rates = DECAY_RATES,
) -> DataFrame:
    """Return the profile rows that the gains and resets update or insert, or all rows if ``nights`` is nonzero.

    ``resets`` has columns ``(user_id, city, night, epoch)``, where ``epoch`` is the epoch that the reset starts. A
    reset zeroes the user's existing needs in that city and the tag rows for their values, inserting any missing ones.
    ``resets`` should be cheap to read, and ``profile`` must have one row per key.
    """
    reset_count, last_epoch = resets.selectExpr(
        "count(*)", "coalesce(max(epoch), 0)"
    ).first()
    initial_scores = profile.selectExpr(
        *PROFILE_KEY, "0 AS night", "0 AS epoch", "score", "false AS touched"
    )
    entries = initial_scores.union(
        gains.selectExpr(*PROFILE_KEY, *ORDER_COLUMNS, "score", "true")
    )
    needs = entries.filter("kind = 'need'").selectExpr(*PROFILE_KEY, "epoch AS since")
    needs = Keys(resets.select("user_id"), reset_count).narrow(needs, "user_id")
    reset_keys = explode_profile_keys(
        needs.join(resets, ["user_id", "city"]).filter("since < epoch"), *ORDER_COLUMNS
    )
    if not nights and last_epoch <= FEW_RESETS:
        return _apply_intraday_updates(profile, gains, reset_keys, last_epoch)

    since_last_reset = (
        entries.selectExpr("*", "0 AS reset_in")
        .union(
            reset_keys.selectExpr(*PROFILE_KEY, *ORDER_COLUMNS, "0L", "true", "epoch")
        )
        .groupBy(*PROFILE_KEY, *ORDER_COLUMNS)
        .agg(
            F.expr("sum(score) AS score"),
            F.expr("any(touched) AS touched"),
            F.expr("max(reset_in) AS reset_in"),
        )
        .selectExpr(
            "*",
            f"max(reset_in) OVER (PARTITION BY {', '.join(PROFILE_KEY)}) AS last_reset",
        )
        .filter("epoch >= last_reset")
        .groupBy(*PROFILE_KEY)
    )
    if not nights:
        totals = since_last_reset.agg(
            F.expr("sum(score) AS score"), F.expr("any(touched) AS touched")
        )
        return totals.filter("touched").drop("touched")

    daily_sums = ", ".join(
        f"sum(if(night = {night}, score, 0))" for night in range(nights)
    )
    daily_gains = since_last_reset.agg(
        F.expr(f"array({daily_sums}) AS gained")
    ).withColumn("rate", get_row_decay_rate(rates))
    final_score = F.aggregate(
        "gained", F.expr("0L"), lambda acc, gain: decayed(acc + gain, F.col("rate"))
    )
    return daily_gains.withColumn("score", final_score).drop("gained", "rate")


def _apply_intraday_updates(
    profile: DataFrame, gains: DataFrame, reset_keys: DataFrame, last_epoch: int
) -> DataFrame:
    """Return the rows affected by ``gains`` or ``reset_keys``. Only those are aggregated; the profile is a lookup."""
    entries = gains.selectExpr(*PROFILE_KEY, "epoch", "score", "0 AS reset_in")
    entries = entries.union(reset_keys.selectExpr(*PROFILE_KEY, "epoch", "0L", "epoch"))
    when_clauses = (
        f"WHEN {epoch} THEN sum(score) FILTER (WHERE epoch >= {epoch})"
        for epoch in range(last_epoch + 1)
    )
    gain_since_reset = F.expr(
        f"CASE max(reset_in) {' '.join(when_clauses)} END AS gained"
    )
    changes = entries.groupBy(*PROFILE_KEY).agg(
        gain_since_reset, F.expr("max(reset_in) > 0 AS was_reset")
    )
    score_expr = "gained + if(was_reset, 0, coalesce(score, 0)) AS score"
    return changes.join(profile, PROFILE_KEY, "left").selectExpr(
        *PROFILE_KEY, score_expr
    )
