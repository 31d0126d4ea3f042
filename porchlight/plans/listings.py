"""Queries on own and marketing listings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from porchlight.functions.times import timestamp_ntz_literal
from porchlight.jobs import index
from porchlight.operators import listings
from porchlight.operators.activity import get_listing_tags
from porchlight.plans.defaults import RUN_START, SAVED_WATERMARK, create_scratch_store
from porchlight.sources.tables import load_folder_tables


def price_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's price tier under both the profile rule and the index rule."""
    tables = load_folder_tables(spark, folder)
    return listings.with_price_tiers(
        listings.union_listings(
            tables["inventory"], tables["marketing_inventory"], "price"
        )
    )


def listing_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six tags of each listing."""
    return get_listing_tags(load_folder_tables(spark, folder))


def article_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Map each unambiguous article to its listing and flag whether the listing still exists."""
    tables = load_folder_tables(spark, folder)
    articles_df = listings.article_listings(tables["article"])
    return listings.with_listing_exists(
        articles_df, tables["inventory"], tables["marketing_inventory"]
    )


def best_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each graded listing's best grade and its rank."""
    return listings.best_grades(load_folder_tables(spark, folder)["inventory_level"])


def build_own_listing_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the index of own listings and read it back."""
    store = create_scratch_store(spark, "index")
    index.rebuild_own(load_folder_tables(spark, folder), store)
    return index.read_index(store)


def build_marketing_listing_index(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Build the index of marketing listings and read it back."""
    store = create_scratch_store(spark, "index")
    index.rebuild_marketing(load_folder_tables(spark, folder), store, seed)
    return index.read_index(store)


def extract_changed_listings(
    spark: SparkSession,
    folder: str,
    watermark: datetime = SAVED_WATERMARK,
    started_at: datetime = RUN_START,
) -> DataFrame:
    """Extract the listings changed since ``watermark``; ``next_mark`` holds the watermark saved by the run."""
    store = create_scratch_store(spark, "extract")
    index.save_mark(store, watermark)
    changed_df = index.extract_changes(
        load_folder_tables(spark, folder), store, started_at
    )
    return changed_df.withColumn(
        "next_mark", timestamp_ntz_literal(index.read_mark(store))
    )


def paginate_changed_listings(
    spark: SparkSession,
    folder: str,
    watermark: datetime = SAVED_WATERMARK,
    page_size: int = listings.PAGE_SIZE,
) -> DataFrame:
    """Paginate the listings changed since ``watermark`` in id order, for loading into a serving database."""
    tables = load_folder_tables(spark, folder)
    listings_df = listings.union_listings(
        tables["inventory"], tables["marketing_inventory"], "created_at", "updated_at"
    )
    paginated_df = listings.with_pagination(
        listings.filter_changed_since(listings_df, watermark), page_size
    )
    return paginated_df.select(*listings.LISTING_KEY, "page", "place", "updated_at")
