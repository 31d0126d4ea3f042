"""Queries on viewing history: co-occurrence counts and the recommendations derived from them."""

from pyspark.sql import DataFrame, SparkSession

from porchlight.operators import cooccurrence, history, minhash, suggestions
from porchlight.sources.tables import load_folder_tables

DEFAULT_TOP_K = 10


def read_listing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of the listing feed."""
    return (
        load_folder_tables(spark, folder)["history_lines"]
        .filter("feed = 'listing'")
        .select("line")
    )


def _read_listing_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.clean(read_listing_lines(spark, folder))


def _listings_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return cooccurrence.memberships(
        _read_listing_history(spark, folder), basket="user_id", member="item_id"
    )


def _users_by_listing(spark: SparkSession, folder: str) -> DataFrame:
    return cooccurrence.memberships(
        _read_listing_history(spark, folder), basket="item_id", member="user_id"
    )


def clean_history(spark: SparkSession, folder: str, separator: str = "\t") -> DataFrame:
    """Parse the user, item and count from each well-formed history line, across all feeds."""
    return history.clean(load_folder_tables(spark, folder)["history_lines"], separator)


def read_numeric_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the listing history rows with numeric ids, as used by jobs with stricter validation."""
    return history.clean_numeric(read_listing_lines(spark, folder))


def count_community_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of communities, count the users who viewed both."""
    memberships_df = cooccurrence.memberships(
        clean_history(spark, folder).filter("feed = 'community'"), "user_id", "item_id"
    )
    return cooccurrence.build_cooccurrence_matrix(memberships_df).toDF(
        "item_id", "other_id", "co_count"
    )


def count_listing_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of listings, count the users who viewed both."""
    return cooccurrence.build_cooccurrence_matrix(
        _listings_by_user(spark, folder)
    ).toDF("item_id", "other_id", "co_count")


def listing_neighbours(
    spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each listing's top ``k`` neighbours by co-occurrence count."""
    neighbours = cooccurrence.find_neighbours(_listings_by_user(spark, folder), top=k)
    return neighbours.ranked().toDF("item_id", "rank", "other_id", "co_count")


def user_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of users, count the listings that both viewed."""
    return cooccurrence.build_cooccurrence_matrix(
        _users_by_listing(spark, folder)
    ).toDF("user_id", "other_id", "similarity")


def find_approximate_user_neighbours(
    spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K, seed: int = 0
) -> DataFrame:
    """Find each user's approximate neighbours with MinHash LSH, to avoid pairing all viewers of a popular listing."""
    neighbours_df = minhash.find_approximate_neighbours(
        _users_by_listing(spark, folder), k, minhash.LshConfig(seed=seed)
    )
    return neighbours_df.toDF("user_id", "rank", "other_id", "similarity")


def get_viewed_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's viewed listings and view counts as one sorted list."""
    return history.collect_viewed_lists(_read_listing_history(spark, folder))


def neighbour_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all listings viewed by each user or their nearest neighbours, with the contributing neighbour for each."""
    return suggestions.suggest_from_neighbours(_read_listing_history(spark, folder))


def unseen_suggestions(
    spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend the top ``k`` unseen listings for each user from their nearest neighbours' history."""
    return suggestions.unseen_from_neighbours(_read_listing_history(spark, folder), k)


def item_suggestions(
    spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend the ``k`` unseen listings that co-occur most often with each user's viewed listings."""
    return suggestions.unseen_from_items(_read_listing_history(spark, folder), k)


def get_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the listings and users covered by the co-occurrence jobs."""
    return suggestions.compute_coverage(
        history.fields(read_listing_lines(spark, folder))
    )


def estimate_feed_sizes(
    spark: SparkSession, folder: str, error: float = cooccurrence.PAIR_ESTIMATE_ERROR
) -> DataFrame:
    """Cheaply estimate each feed's user count, item count and matrix size, within a standard ``error``, to plan a full run."""
    return cooccurrence.estimate_cardinalities(clean_history(spark, folder), error)
