"""Backtest the suggestion methods against users' subsequent views."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.functions.tokens import TokenCipher
from porchlight.operators import backtest
from porchlight.operators.history import clean
from porchlight.plans import history, logs, profiles
from porchlight.plans.defaults import SAMPLE_CIPHER
from porchlight.session import run_concurrently


def evaluate_suggestion_hit_rates(
    spark: SparkSession,
    folder: str,
    k: int = history.DEFAULT_TOP_K,
    cipher: TokenCipher = SAMPLE_CIPHER,
) -> DataFrame:
    """Compute hit rates of item-, user- and content-based suggestions against newly viewed listings in the log.

    All three are generated from the history and the stored profiles, which predate the log.
    """
    methods = (
        history.item_suggestions,
        history.unseen_suggestions,
        profiles.fitting_listings,
    )
    item_based, user_based, content_based = run_concurrently(
        spark, *(partial(method, spark, folder, k) for method in methods)
    )
    suggestions_by_method = {
        "item": item_based.withColumn("is_marketing", F.lit(0)),
        "user": user_based.withColumn("is_marketing", F.lit(0)),
        "need": content_based.withColumn("item_id", F.expr("string(inventory_id)")),
    }
    ground_truth = backtest.get_newly_viewed_listings(
        logs.views(spark, folder, cipher),
        clean(history.read_listing_lines(spark, folder)),
    )
    return backtest.compute_hit_rates(suggestions_by_method, ground_truth, k)
