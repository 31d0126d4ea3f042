"""Queries on likes, visits, links and saved demands, before any scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.jobs import profiles
from porchlight.jobs.layout import SEEN
from porchlight.operators import demands, profile_cells, seen
from porchlight.plans.cells import get_latest_cells
from porchlight.plans.defaults import YESTERDAY, create_scratch_store
from porchlight.sources.tables import load_folder_tables


def stored_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the liked, visited and linked listings already scored for each profile."""
    return profile_cells.read_seen(get_latest_cells(spark, folder))


def liked_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the own and marketing listings that each user currently likes."""
    tables = load_folder_tables(spark, folder)
    return seen.liked_listings(tables["member_likes"], tables["article"])


def get_snapshot_sets(
    spark: SparkSession, folder: str, day: date = YESTERDAY
) -> DataFrame:
    """Return the visited and linked listings in the given day's snapshot."""
    return seen.get_sets_for_day(load_folder_tables(spark, folder)["user_daily"], day)


def update_seen_sets(
    spark: SparkSession, folder: str, day: date = YESTERDAY
) -> DataFrame:
    """Update the seen sets from current likes and a daily snapshot, and return them with an ``is_new`` flag."""
    store = create_scratch_store(spark, "profiles")
    profiles.import_cells(get_latest_cells(spark, folder), store, [SEEN])
    snapshot_df = get_snapshot_sets(spark, folder, day).withColumn(
        "user_id", F.expr("string(user_id)")
    )
    new_df = profiles.update_seen(
        seen.build_like_sets(liked_listings(spark, folder)).union(snapshot_df), store
    )
    flagged_df = store.read(SEEN).join(
        new_df.withColumn("is_new", F.lit(True)), seen.SEEN_KEY, "left"
    )
    return flagged_df.fillna(False, ["is_new"])


def daily_finds(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all snapshots in order and return the days on which each visit and link is new and earns points."""
    snapshots_df = load_folder_tables(spark, folder)["user_daily"]
    steps_df = seen.build_daily_lists(snapshots_df).selectExpr(
        "string(user_id) AS user_id", "source", "p_dt AS step", "ids"
    )
    stored_df = stored_sets(spark, folder).filter(f"source IN {seen.SNAPSHOT_SOURCES}")
    additions_df = seen.get_replay_additions(
        seen.replay(stored_df, steps_df, snapshots_df.select("p_dt").distinct().count())
    )
    return additions_df.selectExpr(
        "bigint(user_id) AS user_id", "source", "step AS p_dt", "inventory_id"
    )


def demand_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price tier that exactly matches each saved demand's price bounds."""
    tiered_df = demands.with_price_tier(
        load_folder_tables(spark, folder)["member_demand"]
    )
    return tiered_df.selectExpr(
        "id AS demand_id", "lower_price", "upper_price", "price_tier"
    )


def expanded_demands(spark: SparkSession, folder: str) -> DataFrame:
    """Expand saved demands into one need per block; a whole district expands to all its blocks."""
    tables = load_folder_tables(spark, folder)
    return demands.build_expanded_needs(
        demands.get_first_form_per_city(tables["member_demand"]), tables["community"]
    )


def get_paired_demand_needs(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each user's first demand into one need per (district, block) pair."""
    return demands.build_paired_needs(
        demands.get_first_form_per_user(
            load_folder_tables(spark, folder)["member_demand"]
        )
    )


def get_changed_demands(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved demands that are new or have changed since they were last scored."""
    forms_df = demands.get_first_form_per_city(
        load_folder_tables(spark, folder)["member_demand"]
    )
    changed_df = demands.changed(
        forms_df, profile_cells.read_city_demands(get_latest_cells(spark, folder))
    )
    return changed_df.select(
        "demand_id", "user_id", "city_id", "updated_at", "stored_updated_at", "reason"
    )
