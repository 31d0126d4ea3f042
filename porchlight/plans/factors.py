"""Queries on matrix factorisation models and item embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.jobs.neighbours import SIMILAR_LISTINGS, train_model
from porchlight.operators import history, nearest
from porchlight.operators.factors import FactorModel, Training
from porchlight.operators.pruning import best_cosines
from porchlight.operators.vector_cells import Search, approximate_neighbours
from porchlight.plans.defaults import create_scratch_store
from porchlight.plans.history import DEFAULT_TOP_K, read_listing_lines
from porchlight.sources.tables import load_folder_tables


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listing history as numeric (user, item, rating) triples."""
    return history.ratings(read_listing_lines(spark, folder))


def _train_factor_model(
    spark: SparkSession, folder: str, training_config: Training
) -> FactorModel:
    return train_model(
        ratings(spark, folder), create_scratch_store(spark, "model"), training_config
    )


def train_explicit_factors(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Train user and listing factors, treating view counts as explicit ratings."""
    return _train_factor_model(spark, folder, Training(seed=seed)).factors


def train_implicit_factors(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Train user and listing factors, treating views as implicit feedback."""
    return _train_factor_model(
        spark, folder, Training(implicit=True, seed=seed)
    ).factors


def get_pairs_to_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rated or directly liked (user, listing) pair with its mean rating."""
    likes_df = load_folder_tables(spark, folder)["member_likes"].filter(
        "status = 1 AND a_id = 0"
    )
    pairs_df = ratings(spark, folder).union(
        likes_df.selectExpr("user_id", "inventory_id", "NULL")
    )
    return pairs_df.groupBy("user_id", "item_id").agg(
        F.expr("avg(rating) AS known_rating")
    )


def predict_ratings(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Predict ratings for the pairs from :func:`get_pairs_to_score` whose user and listing are in the model."""
    return _train_factor_model(spark, folder, Training(seed=seed)).predict(
        get_pairs_to_score(spark, folder)
    )


def get_top_predictions(
    spark: SparkSession,
    folder: str,
    k: int = DEFAULT_TOP_K,
    users_df: DataFrame | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the top ``k`` listings per user by predicted rating, optionally restricted to ``users_df``."""
    return _train_factor_model(spark, folder, Training(seed=seed)).suggest(k, users_df)


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    return load_folder_tables(spark, folder)["embeddings"].toDF("id", "vector")


def compute_item_similarities(
    spark: SparkSession, folder: str, item_id: int | None = None
) -> DataFrame:
    """Compute each item's cosine similarity to ``item_id``, which defaults to the first item with a valid vector."""
    return nearest.cosines_to(_vectors(spark, folder), item_id)


def find_similar_items(
    spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K, item_id: int | None = None
) -> DataFrame:
    """Find the ``k`` items most similar to the given item, including the item itself."""
    return nearest.most_similar_to(_vectors(spark, folder), k, item_id)


def find_nearest_items(
    spark: SparkSession, folder: str, k: int = SIMILAR_LISTINGS
) -> DataFrame:
    """Find each item's exact ``k`` nearest neighbours by cosine similarity, including the item itself."""
    vectors_df = nearest.usable(_vectors(spark, folder))
    return nearest.as_rows(best_cosines(vectors_df, k).lists).toDF(
        "item_id", "rank", "other_id", "cosine"
    )


def find_approximate_nearest_items(
    spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K, seed: int = 0
) -> DataFrame:
    """Find each item's approximate nearest neighbours, excluding itself, for catalogues too large to compare all pairs."""
    neighbours_df = approximate_neighbours(
        nearest.usable(_vectors(spark, folder)), k, Search(seed=seed)
    )
    return neighbours_df.toDF("item_id", "rank", "other_id", "cosine")
