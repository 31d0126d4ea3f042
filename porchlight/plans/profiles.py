"""Queries that read, score, decay and rank the stored profiles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.functions.tokens import TokenCipher
from porchlight.jobs import cells, content, index, profiles
from porchlight.jobs.layout import (
    CELLS,
    CITY_DEMANDS,
    GATES,
    LAST_DEMANDS,
    SCORES,
    SEEN,
    TAG_SUGGESTIONS,
)
from porchlight.operators import decay, listings, profile_cells, ranking, scoring
from porchlight.operators.activity import get_listing_tags
from porchlight.plans.behaviour import liked_listings
from porchlight.plans.cells import get_latest_cells
from porchlight.plans.defaults import SAMPLE_CIPHER, TODAY, create_scratch_store
from porchlight.rules import DECAY_RATES, POINTS, Points, Rates
from porchlight.sources.store import Store, Table
from porchlight.sources.tables import load_folder_tables

DEFAULT_DECAY_RATE = DECAY_RATES["need"]


def create_store_from_cells(spark: SparkSession, folder: str, *tables: Table) -> Store:
    """Create a profile store and populate the given tables from the folder's cells."""
    store = create_scratch_store(spark, "profiles")
    profiles.import_cells(get_latest_cells(spark, folder), store, tables)
    return store


def stored_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the stored JSON cells into rows of tag scores and need counts."""
    return profile_cells.read_scores(get_latest_cells(spark, folder))


def export_canonical_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored profile to a cell store as canonical JSON, and read the cells back."""
    store = create_scratch_store(spark, "cells")
    cells.upsert_cells(profile_cells.write_scores(stored_profile(spark, folder)), store)
    return store.read(CELLS).drop("written_at")


def export_state_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Export the seen sets and scored days of a profile store as JSON cells, and read the cells back."""
    target_store = create_scratch_store(spark, "cells")
    profiles.export_cells(
        create_store_from_cells(spark, folder, SEEN, GATES), target_store, [SEEN, GATES]
    )
    return target_store.read(CELLS).drop("written_at")


def export_demand_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Mark new or changed demands as scored, export each user's demands as one JSON cell, and read the cells back."""
    store = create_store_from_cells(spark, folder, CITY_DEMANDS)
    profiles.mark_demands_scored(load_folder_tables(spark, folder), store)
    profiles.export_cells(store, store, [CITY_DEMANDS])
    return store.read(CELLS).drop("written_at")


def after_searches(
    spark: SparkSession, folder: str, cipher: TokenCipher = SAMPLE_CIPHER
) -> DataFrame:
    """Score every search in the log and return the updated profiles."""
    store = create_store_from_cells(spark, folder, SCORES)
    profiles.score_searches(load_folder_tables(spark, folder), cipher, store)
    return store.read(SCORES)


def after_views(
    spark: SparkSession, folder: str, cipher: TokenCipher = SAMPLE_CIPHER
) -> DataFrame:
    """Score every detail-page view in the log and return the updated profiles."""
    store = create_store_from_cells(spark, folder, SCORES)
    profiles.score_views(load_folder_tables(spark, folder), cipher, store)
    return store.read(SCORES)


def score_new_likes(spark: SparkSession, folder: str) -> DataFrame:
    """Score newly liked listings and return the updated profiles."""
    store = create_store_from_cells(spark, folder, SCORES, SEEN)
    profiles.score_likes(load_folder_tables(spark, folder), store)
    return store.read(SCORES)


def _score_snapshot(
    spark: SparkSession, folder: str, source: str, run_date: date
) -> DataFrame:
    store = create_store_from_cells(spark, folder, SCORES, SEEN, GATES)
    profiles.score_snapshot(load_folder_tables(spark, folder), store, source, run_date)
    return store.read(SCORES)


def score_new_visits(
    spark: SparkSession, folder: str, run_date: date = TODAY
) -> DataFrame:
    """Score new broker-accompanied visits in the previous day's snapshot and return the updated profiles."""
    return _score_snapshot(spark, folder, "visit", run_date)


def score_new_links(
    spark: SparkSession, folder: str, run_date: date = TODAY
) -> DataFrame:
    """Score new links (listing enquiries) in the previous day's snapshot and return the updated profiles."""
    return _score_snapshot(spark, folder, "link", run_date)


def score_changed_demands(spark: SparkSession, folder: str) -> DataFrame:
    """Reset the user's scores for each changed demand's city, score the demand, and return the updated profiles."""
    store = create_store_from_cells(spark, folder, SCORES, CITY_DEMANDS)
    profiles.score_demands(load_folder_tables(spark, folder), store)
    return store.read(SCORES)


def score_demand_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Score only the new values in each user's demand and return the updated profiles."""
    store = create_store_from_cells(spark, folder, SCORES, LAST_DEMANDS)
    profiles.score_demand_differences(load_folder_tables(spark, folder), store)
    return store.read(SCORES)


def apply_flat_like_scores(
    spark: SparkSession, folder: str, score: int = 5
) -> DataFrame:
    """Add a constant ``score`` to all six tags of each liked own listing and return the tag scores."""
    likes_df = (
        liked_listings(spark, folder)
        .filter("is_marketing = 0")
        .withColumn("action", F.lit("like"))
    )
    gains_df = scoring.compute_flat_gains(
        scoring.build_listing_actions(
            likes_df, get_listing_tags(load_folder_tables(spark, folder))
        ),
        score,
    )
    return scoring.get_tag_scores(
        scoring.total(stored_profile(spark, folder), gains_df)
    )


def rebuilt_profile(
    spark: SparkSession,
    folder: str,
    cipher: TokenCipher = SAMPLE_CIPHER,
    points: Points = POINTS,
) -> DataFrame:
    """Backfill all profiles from scratch using every search, view, like, visit and link."""
    store = create_scratch_store(spark, "profiles")
    profiles.backfill(load_folder_tables(spark, folder), cipher, store, points)
    return store.read(SCORES)


def after_nightly_decay(
    spark: SparkSession, folder: str, rates: Rates = DECAY_RATES
) -> DataFrame:
    """Load the folder's cells into a store, run the nightly decay, and return the updated profiles."""
    store = create_scratch_store(spark, "cells")
    cells.merge_writes(load_folder_tables(spark, folder)["profile_cells"], store)
    cells.decay_profiles(store, TODAY, rates)
    return profile_cells.read_scores(store.read(CELLS))


def after_missed_nights(spark: SparkSession, folder: str, nights: int = 7) -> DataFrame:
    """Apply several nights of decay at once and return the updated profiles."""
    return decay.after_nights(stored_profile(spark, folder), nights)


def decay_withdrawn_likes(
    spark: SparkSession, folder: str, rate: float = DEFAULT_DECAY_RATE
) -> DataFrame:
    """Decay the block and community scores for each withdrawn direct like and return the tag scores."""
    tables = load_folder_tables(spark, folder)
    withdrawn_df = tables["member_likes"].filter(
        "status = 0 AND a_id = 0 AND user_id IS NOT NULL"
    )
    locations_df = withdrawn_df.join(
        get_listing_tags(tables).filter("is_marketing = 0"), "inventory_id"
    )
    targets_df = locations_df.unpivot(
        "user_id", ["block", "community"], "tag", "tag_value"
    )
    return scoring.get_tag_scores(
        decay.decay_tag_values(stored_profile(spark, folder), targets_df, rate)
    )


def decay_demand_cities(
    spark: SparkSession, folder: str, rate: float = DEFAULT_DECAY_RATE
) -> DataFrame:
    """Decay each user's needs in every city where they have a saved demand and return the updated profiles."""
    return decay.decay_city_needs(
        stored_profile(spark, folder),
        load_folder_tables(spark, folder)["member_demand"],
        rate,
    )


def replayed_profile(
    spark: SparkSession, folder: str, cipher: TokenCipher = SAMPLE_CIPHER
) -> DataFrame:
    """Replay the full log, applying decay after each day, to reproduce the live service's profiles."""
    store = create_store_from_cells(spark, folder, SCORES, SEEN, CITY_DEMANDS, GATES)
    profiles.replay_log(load_folder_tables(spark, folder), cipher, store)
    return store.read(SCORES)


def ranked_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Rank tag values by score for each user and tag."""
    return ranking.rank_tag_values(stored_profile(spark, folder))


def ranked_needs(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each user's needs by descending count and, separately, by ascending price."""
    rank_columns = {
        "cnt_rank": ranking.need_rank("cnt"),
        "price_rank": ranking.need_rank("price", descending=False),
    }
    return ranking.get_needs(stored_profile(spark, folder)).withColumns(rank_columns)


def fitting_listings(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    """Return the ``k`` most recent listings on sale that match each user's top need."""
    tables = load_folder_tables(spark, folder)
    index_df = index.own_rows(tables).union(
        listings.build_marketing_index(tables["marketing_inventory"])
    )
    return ranking.fitting_listings(
        ranking.get_top_needs(stored_profile(spark, folder)), index_df, k
    )


def matching_listings(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Publish the top ``k`` listings on sale per user and city, ranked by the user's tag scores, and read them back."""
    target_store = create_scratch_store(spark, "suggestions")
    content.suggest_by_tags(
        create_store_from_cells(spark, folder, SCORES),
        load_folder_tables(spark, folder),
        target_store,
        k,
    )
    return target_store.read(TAG_SUGGESTIONS)
